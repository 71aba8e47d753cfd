-- Repeated non-NULL key values for the declared uniqueness rules.
SELECT rule, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM (
    SELECT 'dim_campaign.campaign_id' AS rule, (SELECT count(*) FROM (SELECT campaign_id FROM dim_campaign WHERE campaign_id IS NOT NULL GROUP BY campaign_id HAVING count(*) > 1)) AS violations
UNION ALL
    SELECT 'interactions.interaction_id' AS rule, (SELECT count(*) FROM (SELECT interaction_id FROM interactions WHERE interaction_id IS NOT NULL GROUP BY interaction_id HAVING count(*) > 1)) AS violations
UNION ALL
    SELECT 'dim_customer.customer_id' AS rule, (SELECT count(*) FROM (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)) AS violations
UNION ALL
    SELECT 'dim_driver.driver_id' AS rule, (SELECT count(*) FROM (SELECT driver_id FROM dim_driver WHERE driver_id IS NOT NULL GROUP BY driver_id HAVING count(*) > 1)) AS violations
UNION ALL
    SELECT 'driver_incentives.log_id' AS rule, (SELECT count(*) FROM (SELECT log_id FROM driver_incentives WHERE log_id IS NOT NULL GROUP BY log_id HAVING count(*) > 1)) AS violations
UNION ALL
    SELECT 'dim_restaurant.restaurant_id' AS rule, (SELECT count(*) FROM (SELECT restaurant_id FROM dim_restaurant WHERE restaurant_id IS NOT NULL GROUP BY restaurant_id HAVING count(*) > 1)) AS violations
UNION ALL
    SELECT 'attributed_orders.order_id' AS rule, (SELECT count(*) FROM (SELECT order_id FROM attributed_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS violations
UNION ALL
    SELECT 'tickets.ticket_id' AS rule, (SELECT count(*) FROM (SELECT ticket_id FROM tickets WHERE ticket_id IS NOT NULL GROUP BY ticket_id HAVING count(*) > 1)) AS violations
UNION ALL
    SELECT 'campaign_daily.campaign_id' AS rule, (SELECT count(*) FROM (SELECT campaign_id FROM campaign_daily WHERE campaign_id IS NOT NULL GROUP BY campaign_id HAVING count(*) > 1)) AS violations
UNION ALL
    SELECT 'driver_profile.driver_id' AS rule, (SELECT count(*) FROM (SELECT driver_id FROM driver_profile WHERE driver_id IS NOT NULL GROUP BY driver_id HAVING count(*) > 1)) AS violations
UNION ALL
    SELECT 'report_driver_performance.driver_id' AS rule, (SELECT count(*) FROM (SELECT driver_id FROM report_driver_performance WHERE driver_id IS NOT NULL GROUP BY driver_id HAVING count(*) > 1)) AS violations
)
