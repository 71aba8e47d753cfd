-- The dim_restaurant detail view as defined above.
SELECT * FROM dim_restaurant
