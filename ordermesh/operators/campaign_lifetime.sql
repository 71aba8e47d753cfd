-- Lifetime funnel per campaign, acquisition cost and revenue minus cost.
SELECT c.campaign_id, c.campaign_name, c.start_date, c.end_date, c.campaign_type, c.objective, c.channel,
       c.budget, c.cost_model, c.targeting_strategy,
       m.cnt_exposure, m.cnt_interaction, m.cnt_conversion, m.cnt_customer_conversion_completed,
       m.cnt_customer_acquistion_completed, m.ad_cost_acquistion_thb, m.ad_cost_thb, m.revenue_thb,
       m.ad_cost_acquistion_thb / NULLIF(m.cnt_customer_acquistion_completed, 0) AS cost_per_acquired_customer,
       m.revenue_thb - m.ad_cost_thb AS return_on_ad_spend_thb
FROM dim_campaign c
LEFT JOIN (
    SELECT i.campaign_id,
           count(DISTINCT CASE WHEN i.event_type = 'impression' THEN i.interaction_id END) AS cnt_exposure,
           count(DISTINCT CASE WHEN i.event_type = 'click' THEN i.interaction_id END) AS cnt_interaction,
           count(DISTINCT CASE WHEN i.event_type = 'conversion' THEN i.interaction_id END) AS cnt_conversion,
           count(DISTINCT CASE WHEN i.event_type = 'conversion' AND o.is_net_order THEN i.customer_id END) AS cnt_customer_conversion_completed,
           count(DISTINCT CASE WHEN i.event_type = 'conversion' AND o.is_net_order AND i.is_new_customer THEN i.customer_id END) AS cnt_customer_acquistion_completed,
           sum(CASE WHEN i.event_type = 'conversion' AND o.is_net_order AND i.is_new_customer THEN i.ad_cost_thb END) AS ad_cost_acquistion_thb,
           sum(i.ad_cost_thb) AS ad_cost_thb,
           sum(CASE WHEN o.is_net_order THEN i.revenue_thb END) AS revenue_thb
    FROM interactions i LEFT JOIN attributed_orders o ON i.order_id = o.order_id
    GROUP BY i.campaign_id
) m ON c.campaign_id = m.campaign_id
