-- The customer acquisition summary, published unchanged.
SELECT * FROM customer_acquisition
