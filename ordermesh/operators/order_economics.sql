-- Order-level revenue against ad, incentive and compensation cost; joined rows multiply.
SELECT a.order_id, a.campaign_id, a.driver_id, d.incentive_program, a.order_datetime, a.order_status,
       a.is_net_order,
       d.bonus_amount_per_order_thb IS NOT NULL AS is_incentive_order,
       t.compensation_amount_thb IS NOT NULL AS is_compensation_order,
       a.delivery_zone, a.payment_method, a.total_amount_thb, a.total_amount_thb AS revenue_thb,
       coalesce(i.ad_cost_thb, 0) AS ad_cost_thb,
       coalesce(d.bonus_amount_per_order_thb, 0) AS incentive_cost_thb,
       coalesce(t.compensation_amount_thb, 0) AS compensation_cost_thb,
       coalesce(i.ad_cost_thb, 0) + coalesce(d.bonus_amount_per_order_thb, 0) + coalesce(t.compensation_amount_thb, 0) AS cost_thb
FROM attributed_orders a
LEFT JOIN interactions i ON a.order_id = i.order_id
LEFT JOIN driver_incentives d
  ON a.driver_id = d.driver_id AND CAST(a.order_datetime AS DATE) = d.applied_date AND a.delivery_zone = d.region
LEFT JOIN tickets t ON a.order_id = t.order_id
