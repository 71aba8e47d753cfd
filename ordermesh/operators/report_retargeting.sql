-- The retargeting summary, published unchanged.
SELECT * FROM customer_retargeting
