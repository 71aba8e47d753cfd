-- Extra completed orders per incentive program against the no-incentive baseline of the same zone and day.
SELECT g.label AS incentive_program, g.cnt_driver_day,
       CAST(g.completed AS BIGINT) AS cnt_completed_order,
       g.expected AS expected_completed_order,
       g.extra AS extra_completed_order,
       b.bonus_paid_thb,
       CASE WHEN g.extra > 0 THEN b.bonus_paid_thb / g.extra END AS bonus_per_extra_order_thb
FROM (
    SELECT u.label, count(*) AS cnt_driver_day, sum(u.completed) AS completed,
           sum(CASE WHEN z.baseline IS NOT NULL THEN z.baseline END) AS expected,
           sum(CASE WHEN z.baseline IS NOT NULL THEN u.completed - z.baseline END) AS extra
    FROM (
        SELECT DISTINCT coalesce(l.incentive_program, 'No Incentive') AS label,
               d.driver_id, d.order_date, d.delivery_zone, d.completed
        FROM (
            SELECT driver_id, CAST(order_datetime AS DATE) AS order_date, delivery_zone,
                   count(DISTINCT CASE WHEN is_net_order THEN order_id END) AS completed
            FROM attributed_orders
            WHERE driver_id IS NOT NULL AND delivery_zone IS NOT NULL
            GROUP BY 1, 2, 3
        ) d
        LEFT JOIN driver_incentives l
          ON d.driver_id = l.driver_id AND d.order_date = l.applied_date AND d.delivery_zone = l.region
    ) u
    LEFT JOIN (
        SELECT d.delivery_zone, d.order_date, avg(d.completed) AS baseline
        FROM (
            SELECT driver_id, CAST(order_datetime AS DATE) AS order_date, delivery_zone,
                   count(DISTINCT CASE WHEN is_net_order THEN order_id END) AS completed
            FROM attributed_orders
            WHERE driver_id IS NOT NULL AND delivery_zone IS NOT NULL
            GROUP BY 1, 2, 3
        ) d
        WHERE NOT EXISTS (
            SELECT 1 FROM driver_incentives l
            WHERE d.driver_id = l.driver_id AND d.order_date = l.applied_date AND d.delivery_zone = l.region
        )
        GROUP BY 1, 2
    ) z ON u.delivery_zone = z.delivery_zone AND u.order_date = z.order_date
    GROUP BY u.label
) g
LEFT JOIN (
    SELECT coalesce(l.incentive_program, 'No Incentive') AS label,
           sum(CASE WHEN l.bonus_qualified THEN l.bonus_amount_thb END) AS bonus_paid_thb
    FROM (SELECT DISTINCT * FROM driver_incentives) l
    WHERE EXISTS (
        SELECT 1 FROM attributed_orders a
        WHERE a.driver_id = l.driver_id AND CAST(a.order_datetime AS DATE) = l.applied_date AND a.delivery_zone = l.region
    )
    GROUP BY 1
) b ON g.label = b.label
