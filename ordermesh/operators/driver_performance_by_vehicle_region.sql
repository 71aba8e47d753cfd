-- Driver profile totals by vehicle type and region, with subtotals and a grand total.
SELECT coalesce(vehicle_type, 'all') AS vehicle_type, coalesce(region, 'all') AS region,
       count(DISTINCT driver_id) AS cnt_driver,
       count(DISTINCT CASE WHEN is_active = 1 THEN driver_id END) AS cnt_active_driver,
       CAST(sum(cnt_assigned_order) AS BIGINT) AS total_assigned_order,
       CAST(sum(cnt_completed_order) AS BIGINT) AS total_completed_order,
       CAST(sum(cnt_late_delivery) AS BIGINT) AS total_late_delivery,
       sum(cnt_completed_order) / NULLIF(sum(cnt_assigned_order), 0) AS completion_ratio,
       avg(avg_resp_accepted_order_sec) AS avg_resp_accepted_order_sec,
       avg(driver_rating) AS avg_driver_rating
FROM driver_profile
GROUP BY GROUPING SETS ((vehicle_type, region), (vehicle_type), (region), ())
