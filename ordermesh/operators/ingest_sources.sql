-- Rows of each raw table.
SELECT 'campaign_master' AS source_name, count(*) AS row_count FROM campaign_master
UNION ALL
SELECT 'customers_master' AS source_name, count(*) AS row_count FROM customers_master
UNION ALL
SELECT 'drivers_master' AS source_name, count(*) AS row_count FROM drivers_master
UNION ALL
SELECT 'restaurants_master' AS source_name, count(*) AS row_count FROM restaurants_master
UNION ALL
SELECT 'order_transactions' AS source_name, count(*) AS row_count FROM order_transactions
UNION ALL
SELECT 'order_status_logs' AS source_name, count(*) AS row_count FROM order_status_logs
UNION ALL
SELECT 'campaign_interactions' AS source_name, count(*) AS row_count FROM campaign_interactions
UNION ALL
SELECT 'app_sessions' AS source_name, count(*) AS row_count FROM app_sessions
UNION ALL
SELECT 'driver_incentive_logs' AS source_name, count(*) AS row_count FROM driver_incentive_logs
UNION ALL
SELECT 'support_tickets' AS source_name, count(*) AS row_count FROM support_tickets
UNION ALL
SELECT 'support_ticket_status_logs' AS source_name, count(*) AS row_count FROM support_ticket_status_logs
