-- Demand, completion, timing, unaccepted orders, late complaints and supply by zone and city.
SELECT z.delivery_zone, z.city,
       CAST(z.requests AS BIGINT) AS cnt_delivery_request,
       CAST(z.net AS BIGINT) AS cnt_complete_order,
       z.net / NULLIF(z.requests, 0) AS completion_ratio,
       z.dur / NULLIF(z.net, 0) AS avg_delivery_time_sec,
       CAST(z.unaccepted AS BIGINT) AS cnt_delivery_cancel_unavailable_driver,
       z.km / NULLIF(z.net * 3600, 0) AS avg_delivery_speed_kmh,
       CAST(z.late AS BIGINT) AS cnt_late_delivery,
       s.cnt_driver_active,
       z.requests / NULLIF(s.cnt_driver_active, 0) AS delivery_request_driver_active_ratio
FROM (
    SELECT delivery_zone, coalesce(city, 'all') AS city,
           sum(requests) AS requests, sum(net) AS net, sum(dur) AS dur, sum(km) AS km,
           sum(unaccepted) AS unaccepted, sum(late) AS late
    FROM (
        SELECT b.*, l.late
        FROM (
            SELECT a.delivery_zone, r.city,
                   count(DISTINCT a.order_id) AS requests,
                   count(DISTINCT CASE WHEN a.is_net_order THEN a.order_id END) AS net,
                   sum(CASE WHEN a.is_net_order THEN date_diff('second', m.order_created_datetime, m.order_completed_datetime) END) AS dur,
                   sum(CASE WHEN a.is_net_order THEN a.delivery_distance_km END) AS km,
                   count(DISTINCT CASE WHEN m.order_accepted_datetime IS NULL THEN a.order_id END) AS unaccepted
            FROM attributed_orders a
            LEFT JOIN order_milestones m ON a.order_id = m.order_id
            LEFT JOIN dim_restaurant r ON a.restaurant_id = r.restaurant_id
            GROUP BY a.delivery_zone, r.city
        ) b
        LEFT JOIN (
            SELECT a.delivery_zone, r.city, count(DISTINCT t.ticket_id) AS late
            FROM tickets t
            LEFT JOIN attributed_orders a ON t.order_id = a.order_id
            LEFT JOIN dim_restaurant r ON a.restaurant_id = r.restaurant_id
            WHERE t.issue_type = 'delivery' AND t.issue_sub_type = 'late'
            GROUP BY a.delivery_zone, r.city
        ) l ON b.delivery_zone = l.delivery_zone AND b.city = l.city
    ) bl
    GROUP BY GROUPING SETS ((delivery_zone), (delivery_zone, city))
) z
LEFT JOIN (
    SELECT region, count(DISTINCT CASE WHEN is_active = 1 THEN driver_id END) AS cnt_driver_active
    FROM dim_driver GROUP BY region
) s ON z.delivery_zone = s.region AND z.city = 'all'
