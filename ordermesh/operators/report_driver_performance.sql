-- The driver profile, published unchanged.
SELECT * FROM driver_profile
