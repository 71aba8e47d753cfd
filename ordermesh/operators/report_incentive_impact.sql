-- Per incentive program: completed incentive orders, delivery minutes, pickup share, cost and revenue.
SELECT coalesce(e.incentive_program, 'No Incentive') AS incentive_program,
       count(DISTINCT CASE WHEN e.is_net_order AND e.is_incentive_order THEN e.order_id END) AS cnt_completed_order,
       avg(CASE WHEN e.is_net_order AND e.is_incentive_order
                THEN date_diff('minute', a.order_datetime, a.delivery_datetime) END) AS avg_delivery_time_min,
       count(DISTINCT CASE WHEN a.order_id IS NOT NULL AND a.pickup_datetime IS NULL THEN e.order_id END)
           / count(DISTINCT e.order_id) AS acceptance_ratio,
       sum(e.incentive_cost_thb) AS bonus_amount_paid_thb,
       sum(e.revenue_thb) AS revenue_thb
FROM order_economics e LEFT JOIN attributed_orders a ON e.order_id = a.order_id
GROUP BY 1
