-- Order ids carried by two or more attributed order rows.
SELECT order_id, count(*) AS n_records FROM attributed_orders
WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
