-- Drivers rated below 0 or above 5.
SELECT driver_id, driver_rating FROM dim_driver WHERE driver_rating < 0 OR driver_rating > 5
