-- Orders, completions, delivery minutes and pickup share per program, with a no-incentive baseline.
SELECT c.incentive_program, c.cnt_order, c.cnt_completed_order, m.avg_delivery_time_min, c.acceptance_ratio
FROM (
    SELECT label AS incentive_program,
           count(DISTINCT order_id) AS cnt_order,
           count(DISTINCT CASE WHEN is_net_order THEN order_id END) AS cnt_completed_order,
           count(DISTINCT CASE WHEN pickup_datetime IS NOT NULL THEN order_id END) / count(DISTINCT order_id) AS acceptance_ratio
    FROM (
        SELECT a.*, coalesce(d.incentive_program, 'No Incentive') AS label
        FROM attributed_orders a LEFT JOIN driver_incentives d
          ON a.driver_id = d.driver_id AND CAST(a.order_datetime AS DATE) = d.applied_date AND a.delivery_zone = d.region
    ) j GROUP BY label
) c
LEFT JOIN (
    SELECT label, avg(date_diff('minute', order_datetime, delivery_datetime)) AS avg_delivery_time_min
    FROM (
        SELECT DISTINCT coalesce(d.incentive_program, 'No Incentive') AS label, a.order_id, a.order_datetime, a.delivery_datetime
        FROM attributed_orders a LEFT JOIN driver_incentives d
          ON a.driver_id = d.driver_id AND CAST(a.order_datetime AS DATE) = d.applied_date AND a.delivery_zone = d.region
        WHERE a.is_net_order
    ) GROUP BY label
) m ON c.incentive_program = m.label
