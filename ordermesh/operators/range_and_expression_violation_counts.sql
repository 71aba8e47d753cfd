-- Rows outside the declared ranges or failing the declared row conditions.
SELECT rule, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM (
    SELECT 'dim_driver.driver_rating between 0 and 5' AS rule, count(*) FILTER (WHERE driver_rating < 0 OR driver_rating > 5) AS violations FROM dim_driver
UNION ALL
    SELECT 'dim_restaurant.average_rating between 0 and 5' AS rule, count(*) FILTER (WHERE average_rating < 0 OR average_rating > 5) AS violations FROM dim_restaurant
UNION ALL
    SELECT 'tickets.csat_score between 0 and 5' AS rule, count(*) FILTER (WHERE csat_score < 0 OR csat_score > 5) AS violations FROM tickets
UNION ALL
    SELECT 'dim_campaign: budget > 0' AS rule, count(*) FILTER (WHERE NOT (budget > 0)) AS violations FROM dim_campaign
UNION ALL
    SELECT 'interactions: revenue_thb > 0' AS rule, count(*) FILTER (WHERE NOT (revenue_thb > 0)) AS violations FROM interactions
)
