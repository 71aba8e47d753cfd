-- The attributed_orders detail view as defined above.
SELECT * FROM attributed_orders
