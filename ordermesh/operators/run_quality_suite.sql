-- Every declared data-quality rule with its kind and violation count.
SELECT rule, kind, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM (
    SELECT rule, 'not_null' AS kind, violations FROM (
    SELECT 'dim_campaign.campaign_id' AS rule, count(*) FILTER (WHERE campaign_id IS NULL) AS violations FROM dim_campaign
UNION ALL
    SELECT 'dim_campaign.is_active' AS rule, count(*) FILTER (WHERE is_active IS NULL) AS violations FROM dim_campaign
UNION ALL
    SELECT 'interactions.interaction_id' AS rule, count(*) FILTER (WHERE interaction_id IS NULL) AS violations FROM interactions
UNION ALL
    SELECT 'interactions.is_new_customer' AS rule, count(*) FILTER (WHERE is_new_customer IS NULL) AS violations FROM interactions
UNION ALL
    SELECT 'dim_customer.customer_id' AS rule, count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM dim_customer
UNION ALL
    SELECT 'dim_customer.is_active' AS rule, count(*) FILTER (WHERE is_active IS NULL) AS violations FROM dim_customer
UNION ALL
    SELECT 'dim_driver.driver_id' AS rule, count(*) FILTER (WHERE driver_id IS NULL) AS violations FROM dim_driver
UNION ALL
    SELECT 'dim_driver.is_active' AS rule, count(*) FILTER (WHERE is_active IS NULL) AS violations FROM dim_driver
UNION ALL
    SELECT 'driver_incentives.log_id' AS rule, count(*) FILTER (WHERE log_id IS NULL) AS violations FROM driver_incentives
UNION ALL
    SELECT 'driver_incentives.driver_id' AS rule, count(*) FILTER (WHERE driver_id IS NULL) AS violations FROM driver_incentives
UNION ALL
    SELECT 'dim_restaurant.restaurant_id' AS rule, count(*) FILTER (WHERE restaurant_id IS NULL) AS violations FROM dim_restaurant
UNION ALL
    SELECT 'dim_restaurant.is_active' AS rule, count(*) FILTER (WHERE is_active IS NULL) AS violations FROM dim_restaurant
UNION ALL
    SELECT 'attributed_orders.order_id' AS rule, count(*) FILTER (WHERE order_id IS NULL) AS violations FROM attributed_orders
UNION ALL
    SELECT 'attributed_orders.is_net_order' AS rule, count(*) FILTER (WHERE is_net_order IS NULL) AS violations FROM attributed_orders
UNION ALL
    SELECT 'attributed_orders.is_late_delivery' AS rule, count(*) FILTER (WHERE is_late_delivery IS NULL) AS violations FROM attributed_orders
UNION ALL
    SELECT 'tickets.ticket_id' AS rule, count(*) FILTER (WHERE ticket_id IS NULL) AS violations FROM tickets
UNION ALL
    SELECT 'campaign_daily.report_date' AS rule, count(*) FILTER (WHERE report_date IS NULL) AS violations FROM campaign_daily
UNION ALL
    SELECT 'campaign_daily.campaign_id' AS rule, count(*) FILTER (WHERE campaign_id IS NULL) AS violations FROM campaign_daily
UNION ALL
    SELECT 'driver_profile.driver_id' AS rule, count(*) FILTER (WHERE driver_id IS NULL) AS violations FROM driver_profile
UNION ALL
    SELECT 'zone_heatmap.delivery_zone' AS rule, count(*) FILTER (WHERE delivery_zone IS NULL) AS violations FROM zone_heatmap
UNION ALL
    SELECT 'report_driver_performance.driver_id' AS rule, count(*) FILTER (WHERE driver_id IS NULL) AS violations FROM report_driver_performance
UNION ALL
    SELECT 'report_zone_heatmap.delivery_zone' AS rule, count(*) FILTER (WHERE delivery_zone IS NULL) AS violations FROM report_zone_heatmap
    )
    UNION ALL
    SELECT rule, 'unique' AS kind, violations FROM (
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
    UNION ALL
    SELECT r.rule, 'accepted_values' AS kind, count(v.rule) AS violations
    FROM (VALUES
        ('dim_campaign.campaign_type'),
        ('dim_campaign.objective'),
        ('dim_campaign.channel'),
        ('dim_campaign.cost_model'),
        ('dim_campaign.targeting_strategy'),
        ('interactions.event_type'),
        ('interactions.platform'),
        ('interactions.device_type'),
        ('dim_customer.customer_segment'),
        ('dim_customer.gender'),
        ('dim_driver.region')
    ) r(rule)
    LEFT JOIN (
    SELECT 'dim_campaign.campaign_type' AS rule, CAST(campaign_type AS VARCHAR) AS value, count(*) AS n_records FROM dim_campaign
    WHERE campaign_type IS NOT NULL AND campaign_type NOT IN ('seasonal', 'retargeting', 'acquisition', 'loyalty') GROUP BY campaign_type
UNION ALL
    SELECT 'dim_campaign.objective' AS rule, CAST(objective AS VARCHAR) AS value, count(*) AS n_records FROM dim_campaign
    WHERE objective IS NOT NULL AND objective NOT IN ('increase_orders', 'boost_new_customers', 'reactivate_lapsed') GROUP BY objective
UNION ALL
    SELECT 'dim_campaign.channel' AS rule, CAST(channel AS VARCHAR) AS value, count(*) AS n_records FROM dim_campaign
    WHERE channel IS NOT NULL AND channel NOT IN ('google', 'tiktok', 'facebook', 'email') GROUP BY channel
UNION ALL
    SELECT 'dim_campaign.cost_model' AS rule, CAST(cost_model AS VARCHAR) AS value, count(*) AS n_records FROM dim_campaign
    WHERE cost_model IS NOT NULL AND cost_model NOT IN ('cpa', 'cpc', 'cpv', 'cpm') GROUP BY cost_model
UNION ALL
    SELECT 'dim_campaign.targeting_strategy' AS rule, CAST(targeting_strategy AS VARCHAR) AS value, count(*) AS n_records FROM dim_campaign
    WHERE targeting_strategy IS NOT NULL AND targeting_strategy NOT IN ('broad', 'lookalike', 'custom') GROUP BY targeting_strategy
UNION ALL
    SELECT 'interactions.event_type' AS rule, CAST(event_type AS VARCHAR) AS value, count(*) AS n_records FROM interactions
    WHERE event_type IS NOT NULL AND event_type NOT IN ('conversion', 'click', 'impression') GROUP BY event_type
UNION ALL
    SELECT 'interactions.platform' AS rule, CAST(platform AS VARCHAR) AS value, count(*) AS n_records FROM interactions
    WHERE platform IS NOT NULL AND platform NOT IN ('google', 'facebook', 'tiktok') GROUP BY platform
UNION ALL
    SELECT 'interactions.device_type' AS rule, CAST(device_type AS VARCHAR) AS value, count(*) AS n_records FROM interactions
    WHERE device_type IS NOT NULL AND device_type NOT IN ('web', 'ios', 'android') GROUP BY device_type
UNION ALL
    SELECT 'dim_customer.customer_segment' AS rule, CAST(customer_segment AS VARCHAR) AS value, count(*) AS n_records FROM dim_customer
    WHERE customer_segment IS NOT NULL AND customer_segment NOT IN ('new', 'churn_risk', 'loyal', 'inactive') GROUP BY customer_segment
UNION ALL
    SELECT 'dim_customer.gender' AS rule, CAST(gender AS VARCHAR) AS value, count(*) AS n_records FROM dim_customer
    WHERE gender IS NOT NULL AND gender NOT IN (0, 1, 2) GROUP BY gender
UNION ALL
    SELECT 'dim_driver.region' AS rule, CAST(region AS VARCHAR) AS value, count(*) AS n_records FROM dim_driver
    WHERE region IS NOT NULL AND region NOT IN ('metro', 'central', 'north', 'east', 'south') GROUP BY region
    ) v ON r.rule = v.rule
    GROUP BY r.rule
    UNION ALL
    SELECT rule, 'relationships' AS kind, violations FROM (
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
    UNION ALL
    SELECT rule, 'range' AS kind, violations FROM (
    SELECT 'dim_driver.driver_rating between 0 and 5' AS rule, count(*) FILTER (WHERE driver_rating < 0 OR driver_rating > 5) AS violations FROM dim_driver
UNION ALL
    SELECT 'dim_restaurant.average_rating between 0 and 5' AS rule, count(*) FILTER (WHERE average_rating < 0 OR average_rating > 5) AS violations FROM dim_restaurant
UNION ALL
    SELECT 'tickets.csat_score between 0 and 5' AS rule, count(*) FILTER (WHERE csat_score < 0 OR csat_score > 5) AS violations FROM tickets
    )
    UNION ALL
    SELECT rule, 'expression' AS kind, violations FROM (
    SELECT 'dim_campaign: budget > 0' AS rule, count(*) FILTER (WHERE NOT (budget > 0)) AS violations FROM dim_campaign
UNION ALL
    SELECT 'interactions: revenue_thb > 0' AS rule, count(*) FILTER (WHERE NOT (revenue_thb > 0)) AS violations FROM interactions
    )
)
