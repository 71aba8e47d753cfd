-- The fifty drivers with the most resolved rider complaints.
SELECT * FROM report_driver_complaints ORDER BY total_complainted DESC, driver_id LIMIT 50
