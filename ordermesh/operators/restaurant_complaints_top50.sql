-- The fifty restaurants with the most resolved food complaints.
SELECT * FROM report_restaurant_complaints ORDER BY total_complainted DESC, restaurant_id LIMIT 50
