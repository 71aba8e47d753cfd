-- Return, spend, gap and 30-day retention after an order attributed to a retargeting campaign.
SELECT coalesce(campaign_id, 'all') AS campaign_id, coalesce(targeting_strategy, 'all') AS targeting_strategy,
       count(DISTINCT customer_id) AS cnt_customers_targeted,
       count(DISTINCT CASE WHEN returned THEN customer_id END) / NULLIF(count(DISTINCT customer_id), 0) AS ratio_returned_customer,
       sum(spend) AS total_spend_after_retarget_thb,
       avg(gap) AS avg_time_gap_original_return_order_day,
       count(DISTINCT CASE WHEN retained THEN customer_id END) / NULLIF(count(DISTINCT customer_id), 0) AS ratio_retained_customer
FROM (
    SELECT c.campaign_id, c.targeting_strategy, p.customer_id, p.returned, p.retained, p.spend, p.gap
    FROM dim_campaign c
    LEFT JOIN (
        SELECT a.campaign_id, a.customer_id,
               count(l.order_datetime) > 0 AS returned,
               coalesce(bool_or(date_diff('day', CAST(a.anchor AS DATE), CAST(l.order_datetime AS DATE)) <= 30), false) AS retained,
               sum(l.total_amount_thb) AS spend,
               date_diff('day', CAST(a.anchor AS DATE), CAST(min(l.order_datetime) AS DATE)) AS gap
        FROM (
            SELECT o.campaign_id, o.customer_id, min(o.order_datetime) AS anchor
            FROM attributed_orders o
            JOIN dim_campaign r ON o.campaign_id = r.campaign_id AND r.campaign_type = 'retargeting'
            WHERE o.is_net_order
            GROUP BY o.campaign_id, o.customer_id
        ) a
        LEFT JOIN attributed_orders l
          ON l.customer_id = a.customer_id AND l.is_net_order AND l.order_datetime > a.anchor
        GROUP BY a.campaign_id, a.customer_id, a.anchor
    ) p ON p.campaign_id = c.campaign_id
    WHERE c.campaign_type = 'retargeting'
) x
GROUP BY GROUPING SETS ((campaign_id, targeting_strategy), (targeting_strategy))
