-- Row count of every model of a full build.
SELECT 'dim_campaign' AS model_name, 'view' AS materialization, count(*) AS row_count FROM dim_campaign
UNION ALL
SELECT 'dim_customer' AS model_name, 'view' AS materialization, count(*) AS row_count FROM dim_customer
UNION ALL
SELECT 'dim_driver' AS model_name, 'view' AS materialization, count(*) AS row_count FROM dim_driver
UNION ALL
SELECT 'dim_restaurant' AS model_name, 'view' AS materialization, count(*) AS row_count FROM dim_restaurant
UNION ALL
SELECT 'interactions' AS model_name, 'view' AS materialization, count(*) AS row_count FROM interactions
UNION ALL
SELECT 'attributed_orders' AS model_name, 'view' AS materialization, count(*) AS row_count FROM attributed_orders
UNION ALL
SELECT 'order_milestones' AS model_name, 'view' AS materialization, count(*) AS row_count FROM order_milestones
UNION ALL
SELECT 'driver_incentives' AS model_name, 'view' AS materialization, count(*) AS row_count FROM driver_incentives
UNION ALL
SELECT 'tickets' AS model_name, 'view' AS materialization, count(*) AS row_count FROM tickets
UNION ALL
SELECT 'dim_date', 'table', count(*) FROM generate_series(TIMESTAMP '1990-01-01', TIMESTAMP '2050-12-31', INTERVAL 1 DAY)
UNION ALL
SELECT 'campaign_daily', 'table', count(*) FROM campaign_daily
UNION ALL
SELECT 'campaign_lifetime', 'table', count(*) FROM campaign_lifetime
UNION ALL
SELECT 'customer_profile', 'table', count(*) FROM customer_profile
UNION ALL
SELECT 'customer_acquisition', 'table', count(*) FROM customer_acquisition
UNION ALL
SELECT 'customer_retargeting', 'table', count(*) FROM customer_retargeting
UNION ALL
SELECT 'driver_profile', 'table', count(*) FROM driver_profile
UNION ALL
SELECT 'zone_heatmap', 'table', count(*) FROM zone_heatmap
UNION ALL
SELECT 'order_economics', 'table', count(*) FROM order_economics
UNION ALL
SELECT 'restaurant_profile', 'table', count(*) FROM restaurant_profile
UNION ALL
SELECT 'complaints_daily', 'table', count(*) FROM complaints_daily
UNION ALL
SELECT 'report_campaign_monthly', 'table', count(*) FROM report_campaign_monthly
UNION ALL
SELECT 'report_acquisition', 'table', count(*) FROM report_acquisition
UNION ALL
SELECT 'report_retargeting', 'table', count(*) FROM report_retargeting
UNION ALL
SELECT 'report_driver_performance', 'table', count(*) FROM report_driver_performance
UNION ALL
SELECT 'report_zone_heatmap', 'table', count(*) FROM report_zone_heatmap
UNION ALL
SELECT 'report_incentive_impact', 'table', count(*) FROM report_incentive_impact
UNION ALL
SELECT 'report_complaints_monthly', 'table', count(*) FROM report_complaints_monthly
UNION ALL
SELECT 'report_driver_complaints', 'table', count(*) FROM report_driver_complaints
UNION ALL
SELECT 'report_restaurant_complaints', 'table', count(*) FROM report_restaurant_complaints
UNION ALL
SELECT 'report_resolution', 'table', count(*) FROM report_resolution
