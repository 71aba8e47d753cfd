-- Funnel per campaign per running day inside the 2024 reporting window.
SELECT d.report_date, c.campaign_id, c.campaign_name, c.start_date, c.end_date, c.campaign_type,
       c.objective, c.channel, c.budget, c.cost_model, c.targeting_strategy,
       m.cnt_exposure, m.cnt_interaction, m.cnt_customer_conversion_completed, m.ad_cost_thb, m.revenue_thb
FROM (
    SELECT CAST(ts AS DATE) AS report_date
    FROM generate_series(TIMESTAMP '2023-12-31', TIMESTAMP '2024-12-30', INTERVAL 1 DAY) t(ts)
) d
LEFT JOIN dim_campaign c ON d.report_date BETWEEN c.start_date AND c.end_date
LEFT JOIN (
    SELECT i.campaign_id, i.interaction_date,
           count(DISTINCT CASE WHEN i.event_type = 'impression' THEN i.interaction_id END) AS cnt_exposure,
           count(DISTINCT CASE WHEN i.event_type = 'click' THEN i.interaction_id END) AS cnt_interaction,
           count(DISTINCT CASE WHEN i.event_type = 'conversion' AND o.is_net_order THEN i.customer_id END) AS cnt_customer_conversion_completed,
           sum(i.ad_cost_thb) AS ad_cost_thb,
           sum(CASE WHEN o.is_net_order THEN i.revenue_thb END) AS revenue_thb
    FROM interactions i LEFT JOIN attributed_orders o ON i.order_id = o.order_id
    GROUP BY i.campaign_id, i.interaction_date
) m ON m.campaign_id = c.campaign_id AND m.interaction_date = d.report_date
