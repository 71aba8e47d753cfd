-- Unit economics with one row per order: its most advanced export row, each
-- interaction, incentive log and ticket counted once, and the margin.
SELECT f.order_id, f.customer_id, f.driver_id, a.campaign_id, f.order_datetime, f.order_status,
       coalesce(f.order_status = 'completed', false) AS is_net_order,
       f.delivery_zone,
       coalesce(a.cnt_conversion, 0) AS cnt_conversion,
       coalesce(t.cnt_ticket, 0) AS cnt_ticket,
       f.total_amount AS revenue_thb,
       coalesce(a.ad_cost, 0) AS ad_cost_thb,
       coalesce(l.incentive, 0) AS incentive_cost_thb,
       coalesce(t.compensation, 0) AS compensation_cost_thb,
       coalesce(a.ad_cost, 0) + coalesce(l.incentive, 0) + coalesce(t.compensation, 0) AS cost_thb,
       f.total_amount - (coalesce(a.ad_cost, 0) + coalesce(l.incentive, 0) + coalesce(t.compensation, 0)) AS margin_thb
FROM (
    SELECT * FROM (
        SELECT o.*, row_number() OVER (
            PARTITION BY order_id
            ORDER BY coalesce(order_status <> 'accepted', false) DESC,
                     delivery_datetime DESC NULLS LAST, pickup_datetime DESC NULLS LAST,
                     order_datetime DESC NULLS LAST, order_status DESC NULLS LAST,
                     total_amount DESC NULLS LAST, customer_id DESC NULLS LAST,
                     driver_id DESC NULLS LAST, delivery_zone DESC NULLS LAST
        ) AS rn
        FROM order_transactions o
    ) WHERE rn = 1
) f
LEFT JOIN (
    SELECT order_id, sum(ad_cost) AS ad_cost,
           count(*) FILTER (WHERE is_conversion) AS cnt_conversion,
           (list(conv_campaign ORDER BY conv_time NULLS FIRST, conv_campaign) FILTER (WHERE is_conversion))[1] AS campaign_id
    FROM (
        SELECT order_id, interaction_id, max(ad_cost_thb) AS ad_cost,
               bool_or(event_type = 'conversion') AS is_conversion,
               min(interaction_datetime) FILTER (WHERE event_type = 'conversion') AS conv_time,
               min(campaign_id) FILTER (WHERE event_type = 'conversion') AS conv_campaign
        FROM interactions WHERE order_id IS NOT NULL
        GROUP BY order_id, interaction_id
    ) GROUP BY order_id
) a ON f.order_id = a.order_id
LEFT JOIN (
    SELECT order_id, sum(compensation) AS compensation, count(*) AS cnt_ticket
    FROM (
        SELECT order_id, ticket_id, max(compensation_amount_thb) AS compensation
        FROM tickets WHERE order_id IS NOT NULL
        GROUP BY order_id, ticket_id
    ) GROUP BY order_id
) t ON f.order_id = t.order_id
LEFT JOIN (
    SELECT driver_id, applied_date, region, sum(bonus) AS incentive
    FROM (
        SELECT log_id, max(driver_id) AS driver_id, max(applied_date) AS applied_date,
               max(region) AS region, max(bonus_amount_per_order_thb) AS bonus
        FROM driver_incentives GROUP BY log_id
    ) GROUP BY driver_id, applied_date, region
) l ON f.driver_id = l.driver_id AND CAST(f.order_datetime AS DATE) = l.applied_date AND f.delivery_zone = l.region
