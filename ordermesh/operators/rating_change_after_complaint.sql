-- Mean rating of drivers and restaurants before and after their first complaint.
, complaints AS (
    SELECT 'driver' AS entity_type, driver_id AS entity_id, min(opened_datetime) AS since, count(DISTINCT ticket_id) AS n
    FROM support_tickets WHERE issue_type = 'rider' AND driver_id IS NOT NULL GROUP BY driver_id
    UNION ALL
    SELECT 'restaurant', restaurant_id, min(opened_datetime), count(DISTINCT ticket_id)
    FROM support_tickets WHERE issue_type = 'food' AND restaurant_id IS NOT NULL GROUP BY restaurant_id
),
rated AS (
    SELECT DISTINCT 'driver' AS entity_type, driver_id AS entity_id, rating_id, rated_at, rating FROM rating_history
    UNION ALL
    SELECT DISTINCT 'restaurant', restaurant_id, rating_id, rated_at, rating FROM rating_history
),
masters AS (
    SELECT 'driver' AS entity_type, driver_id AS entity_id, driver_rating AS rating FROM drivers_master
    UNION ALL SELECT 'restaurant', restaurant_id, average_rating FROM restaurants_master
)
SELECT c.entity_type, c.entity_id, c.since AS first_complaint_datetime, c.n AS cnt_complaint,
       count(r.rating) FILTER (WHERE r.rated_at < c.since) AS cnt_rating_before,
       avg(r.rating) FILTER (WHERE r.rated_at < c.since) AS avg_rating_before,
       count(r.rating) FILTER (WHERE r.rated_at >= c.since) AS cnt_rating_after,
       avg(r.rating) FILTER (WHERE r.rated_at >= c.since) AS avg_rating_after,
       avg(r.rating) FILTER (WHERE r.rated_at >= c.since) - avg(r.rating) FILTER (WHERE r.rated_at < c.since) AS rating_change,
       any_value(m.rating) AS current_rating
FROM complaints c
LEFT JOIN rated r ON r.entity_type = c.entity_type AND r.entity_id = c.entity_id
LEFT JOIN masters m ON m.entity_type = c.entity_type AND m.entity_id = c.entity_id
GROUP BY c.entity_type, c.entity_id, c.since, c.n
