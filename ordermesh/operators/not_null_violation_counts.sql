-- NULL counts for the declared not-null rules.
SELECT rule, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM (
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
