-- Funnel per campaign and month over all interactions.
SELECT i.campaign_id, CAST(date_trunc('month', i.interaction_date) AS DATE) AS report_month,
       count(DISTINCT CASE WHEN i.event_type = 'impression' THEN i.interaction_id END) AS monthly_cnt_exposure,
       count(DISTINCT CASE WHEN i.event_type = 'click' THEN i.interaction_id END) AS monthly_cnt_interaction,
       count(DISTINCT CASE WHEN i.event_type = 'conversion' THEN i.interaction_id END) AS monthly_cnt_conversion,
       count(DISTINCT CASE WHEN i.event_type = 'conversion' AND o.is_net_order THEN i.customer_id END) AS monthly_cnt_customer_conversion_completed,
       sum(i.ad_cost_thb) AS monthly_ad_cost_thb,
       sum(CASE WHEN o.is_net_order THEN i.revenue_thb END) AS monthly_revenue_thb
FROM interactions i LEFT JOIN attributed_orders o ON i.order_id = o.order_id
GROUP BY 1, 2
