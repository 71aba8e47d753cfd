-- Per customer: sessions, orders, engagement, first touch and first attributed conversion.
SELECT c.customer_id, c.signup_date, c.referral_source, c.customer_segment, c.is_active, c.birth_year,
       c.gender, c.preferred_device,
       s.first_active_datetime, s.latest_active_datetime,
       o.total_net_orders, o.total_gross_orders, o.total_spent_thb, o.avg_order_value_thb,
       o.first_order_datetime, o.latest_order_datetime,
       e.total_campaigns_engaged, e.total_campaigns_clicked, e.total_campaigns_converted,
       e.first_campaign_id_engagement, e.first_campaign_datetime_engagement,
       o.first_campaign_id_converted, o.first_campaign_datetime_converted,
       coalesce(e.cost, 0) AS total_campaign_cost_thb,
       coalesce(e.revenue, 0) AS total_campaign_revenue_thb
FROM dim_customer c
LEFT JOIN (
    SELECT customer_id, min(session_start) AS first_active_datetime, min(session_end) AS latest_active_datetime
    FROM app_sessions GROUP BY customer_id
) s ON c.customer_id = s.customer_id
LEFT JOIN (
    SELECT customer_id,
           count(DISTINCT CASE WHEN is_net_order THEN order_id END) AS total_net_orders,
           count(DISTINCT order_id) AS total_gross_orders,
           sum(CASE WHEN is_net_order THEN total_amount_thb END) AS total_spent_thb,
           avg(CASE WHEN is_net_order THEN total_amount_thb END) AS avg_order_value_thb,
           min(order_datetime) AS first_order_datetime,
           max(order_datetime) AS latest_order_datetime,
           min(CASE WHEN is_net_order AND campaign_id IS NOT NULL THEN order_datetime END) AS first_campaign_datetime_converted,
           (list(campaign_id ORDER BY order_datetime, campaign_id)
               FILTER (WHERE is_net_order AND campaign_id IS NOT NULL AND order_datetime IS NOT NULL))[1] AS first_campaign_id_converted
    FROM attributed_orders GROUP BY customer_id
) o ON c.customer_id = o.customer_id
LEFT JOIN (
    SELECT customer_id,
           count(DISTINCT interaction_id) AS total_campaigns_engaged,
           count(DISTINCT CASE WHEN event_type = 'click' THEN interaction_id END) AS total_campaigns_clicked,
           count(DISTINCT CASE WHEN event_type = 'conversion' THEN interaction_id END) AS total_campaigns_converted,
           min(interaction_datetime) AS first_campaign_datetime_engagement,
           (list(campaign_id ORDER BY interaction_datetime, campaign_id)
               FILTER (WHERE interaction_datetime IS NOT NULL))[1] AS first_campaign_id_engagement,
           sum(ad_cost_thb) AS cost, sum(revenue_thb) AS revenue
    FROM interactions GROUP BY customer_id
) e ON c.customer_id = e.customer_id
