-- Kilometres over hours from creation to completion of completed orders, per zone.
SELECT delivery_zone,
       count(*) AS cnt_order,
       sum(delivery_distance_km) AS total_distance_km,
       sum(secs) / 3600.0 AS total_hours,
       sum(delivery_distance_km) / (sum(secs) / 3600.0) AS avg_delivery_speed_kmh
FROM (
    SELECT DISTINCT a.order_id, a.delivery_zone, a.delivery_distance_km,
           (epoch_us(m.order_completed_datetime) - epoch_us(m.order_created_datetime)) / 1000000.0 AS secs
    FROM attributed_orders a JOIN order_milestones m ON a.order_id = m.order_id
    WHERE a.is_net_order AND a.delivery_distance_km IS NOT NULL
      AND m.order_created_datetime IS NOT NULL AND m.order_completed_datetime IS NOT NULL
      AND m.order_completed_datetime > m.order_created_datetime
) GROUP BY delivery_zone
