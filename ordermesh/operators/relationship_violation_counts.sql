-- Dangling non-NULL keys for the declared relationships.
SELECT rule, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM (
    SELECT 'interactions.campaign_id -> dim_campaign.campaign_id' AS rule, count(*) AS violations FROM interactions x
    WHERE x.campaign_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_campaign p WHERE p.campaign_id = x.campaign_id)
UNION ALL
    SELECT 'interactions.customer_id -> dim_customer.customer_id' AS rule, count(*) AS violations FROM interactions x
    WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer p WHERE p.customer_id = x.customer_id)
UNION ALL
    SELECT 'interactions.session_id -> app_sessions.session_id' AS rule, count(*) AS violations FROM interactions x
    WHERE x.session_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM app_sessions p WHERE p.session_id = x.session_id)
UNION ALL
    SELECT 'interactions.order_id -> attributed_orders.order_id' AS rule, count(*) AS violations FROM interactions x
    WHERE x.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM attributed_orders p WHERE p.order_id = x.order_id)
UNION ALL
    SELECT 'attributed_orders.customer_id -> dim_customer.customer_id' AS rule, count(*) AS violations FROM attributed_orders x
    WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer p WHERE p.customer_id = x.customer_id)
UNION ALL
    SELECT 'attributed_orders.restaurant_id -> dim_restaurant.restaurant_id' AS rule, count(*) AS violations FROM attributed_orders x
    WHERE x.restaurant_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_restaurant p WHERE p.restaurant_id = x.restaurant_id)
UNION ALL
    SELECT 'attributed_orders.driver_id -> dim_driver.driver_id' AS rule, count(*) AS violations FROM attributed_orders x
    WHERE x.driver_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_driver p WHERE p.driver_id = x.driver_id)
UNION ALL
    SELECT 'attributed_orders.campaign_id -> dim_campaign.campaign_id' AS rule, count(*) AS violations FROM attributed_orders x
    WHERE x.campaign_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_campaign p WHERE p.campaign_id = x.campaign_id)
UNION ALL
    SELECT 'order_milestones.order_id -> attributed_orders.order_id' AS rule, count(*) AS violations FROM order_milestones x
    WHERE x.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM attributed_orders p WHERE p.order_id = x.order_id)
UNION ALL
    SELECT 'tickets.order_id -> attributed_orders.order_id' AS rule, count(*) AS violations FROM tickets x
    WHERE x.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM attributed_orders p WHERE p.order_id = x.order_id)
UNION ALL
    SELECT 'tickets.customer_id -> dim_customer.customer_id' AS rule, count(*) AS violations FROM tickets x
    WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer p WHERE p.customer_id = x.customer_id)
UNION ALL
    SELECT 'tickets.driver_id -> dim_driver.driver_id' AS rule, count(*) AS violations FROM tickets x
    WHERE x.driver_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_driver p WHERE p.driver_id = x.driver_id)
UNION ALL
    SELECT 'tickets.restaurant_id -> dim_restaurant.restaurant_id' AS rule, count(*) AS violations FROM tickets x
    WHERE x.restaurant_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_restaurant p WHERE p.restaurant_id = x.restaurant_id)
)
