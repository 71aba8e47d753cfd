-- The driver_incentives detail view as defined above.
SELECT * FROM driver_incentives
