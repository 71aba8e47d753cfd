-- The dim_driver detail view as defined above.
SELECT * FROM dim_driver
