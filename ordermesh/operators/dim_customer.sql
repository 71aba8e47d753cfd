-- The dim_customer detail view as defined above.
SELECT * FROM dim_customer
