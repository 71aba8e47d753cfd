-- Campaign-acquired customers at fifteen campaign and platform grains.
SELECT coalesce(campaign_type, 'all') AS campaign_type, coalesce(objective, 'all') AS objective,
       coalesce(channel, 'all') AS channel, coalesce(platform, 'all') AS platform,
       coalesce(campaign_id, 'all') AS campaign_id,
       count(DISTINCT customer_id) AS cnt_first_time_campaign_customer,
       avg(value) AS avg_purchase_value_thb,
       avg(orders) AS avg_repeated_order_after_acquistion,
       avg(retention) AS avg_customer_retention_day,
       avg(lead_sec) AS avg_interaction_order_sec,
       sum(touch_cost) AS total_ad_cost_thb
FROM (
    SELECT p.customer_id, c.campaign_type, c.objective, c.channel, t.platform,
           p.first_campaign_id_converted AS campaign_id,
           p.avg_order_value_thb AS value, p.total_net_orders AS orders,
           date_diff('day', CAST(p.first_order_datetime AS DATE),
                     CAST(coalesce(p.latest_active_datetime, p.latest_order_datetime) AS DATE)) AS retention,
           date_diff('second', p.first_campaign_datetime_engagement, p.first_order_datetime) AS lead_sec,
           t.ad_cost_thb AS touch_cost
    FROM customer_profile p
    LEFT JOIN dim_campaign c ON c.campaign_id = p.first_campaign_id_converted
    LEFT JOIN (
        SELECT customer_id, campaign_id, platform, ad_cost_thb,
               row_number() OVER (PARTITION BY customer_id, campaign_id
                                  ORDER BY interaction_datetime ASC NULLS LAST, interaction_id) AS rn
        FROM interactions
    ) t ON t.customer_id = p.customer_id AND t.campaign_id = p.first_campaign_id_converted AND t.rn = 1
    WHERE p.first_order_datetime = p.first_campaign_datetime_converted
) x
GROUP BY GROUPING SETS (
    (campaign_type, objective, channel, platform, campaign_id),
    (campaign_type), (objective), (channel), (platform),
    (campaign_type, objective), (campaign_type, channel), (campaign_type, platform),
    (objective, channel), (objective, platform), (channel, platform),
    (campaign_type, objective, channel), (campaign_type, objective, platform), (objective, channel, platform),
    (campaign_type, objective, channel, platform)
)
