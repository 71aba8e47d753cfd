-- The nine detail views over the raw tables, as common table expressions.
dim_campaign AS (
    SELECT campaign_id, campaign_name, start_date, end_date,
           CAST(date_diff('day', start_date, end_date) AS BIGINT) AS campaign_duration_day,
           campaign_type, objective, channel, budget, cost_model, targeting_strategy, is_active
    FROM campaign_master
),
dim_customer AS (
    SELECT customer_id, signup_date, customer_segment,
           CASE lower(status) WHEN 'active' THEN true WHEN 'inactive' THEN false END AS is_active,
           referral_source, birth_year,
           CAST(CASE lower(gender) WHEN 'male' THEN 0 WHEN 'female' THEN 1 WHEN 'other' THEN 2 END AS INTEGER) AS gender,
           preferred_device
    FROM customers_master
),
dim_driver AS (
    SELECT driver_id, join_date, vehicle_type, region,
           CAST(CASE active_status WHEN 'active' THEN 1 WHEN 'inactive' THEN 0 END AS INTEGER) AS is_active,
           driver_rating, bonus_tier
    FROM drivers_master
),
dim_restaurant AS (
    SELECT restaurant_id, name AS restaurant_name, category, city, average_rating,
           CASE lower(active_status) WHEN 'active' THEN true WHEN 'inactive' THEN false END AS is_active,
           prep_time_min
    FROM restaurants_master
),
interactions AS (
    SELECT interaction_id, campaign_id, customer_id, session_id, order_id,
           CAST(interaction_datetime AS DATE) AS interaction_date, interaction_datetime,
           event_type, platform, device_type, ad_cost AS ad_cost_thb, revenue AS revenue_thb, is_new_customer
    FROM campaign_interactions
),
attributed_orders AS (
    SELECT o.order_id, o.customer_id, o.restaurant_id, o.driver_id, c.campaign_id,
           o.order_datetime, o.pickup_datetime, o.delivery_datetime, o.order_status,
           coalesce(o.order_status = 'completed', false) AS is_net_order,
           o.delivery_zone, o.total_amount AS total_amount_thb, o.payment_method,
           o.is_late_delivery, o.delivery_distance_km
    FROM order_transactions o
    LEFT JOIN (
        SELECT order_id, campaign_id FROM campaign_interactions
        WHERE event_type = 'conversion' AND order_id IS NOT NULL
    ) c ON o.order_id = c.order_id
),
order_milestones AS (
    SELECT order_id,
           CAST(CASE WHEN max(CASE WHEN status = 'completed' THEN status_datetime END) IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS is_net_order,
           max(CASE WHEN status = 'created' THEN status_datetime END) AS order_created_datetime,
           max(CASE WHEN status = 'accepted' THEN status_datetime END) AS order_accepted_datetime,
           max(CASE WHEN status = 'picked_up' THEN status_datetime END) AS order_picked_up_datetime,
           max(CASE WHEN status = 'completed' THEN status_datetime END) AS order_completed_datetime,
           max(CASE WHEN status = 'failed' THEN status_datetime END) AS order_failed_datetime,
           max(CASE WHEN status = 'canceled' THEN status_datetime END) AS order_canceled_datetime
    FROM order_status_logs
    GROUP BY order_id
),
driver_incentives AS (
    SELECT log_id, driver_id, incentive_program, bonus_amount AS bonus_amount_thb, applied_date,
           delivery_target, actual_deliveries, bonus_qualified,
           (CASE WHEN bonus_qualified THEN bonus_amount ELSE 0 END) / NULLIF(actual_deliveries, 0) AS bonus_amount_per_order_thb,
           region
    FROM driver_incentive_logs
),
tickets AS (
    SELECT ticket_id, order_id, customer_id, driver_id, restaurant_id, issue_type, issue_sub_type, channel,
           opened_datetime, resolved_datetime, status, csat_score,
           compensation_amount AS compensation_amount_thb, resolved_by_agent_id
    FROM support_tickets
)
