-- Ad cost, net-order revenue and return on ad spend per channel and month.
SELECT c.channel, m.report_month,
       count(DISTINCT m.campaign_id) AS cnt_campaign,
       CAST(sum(m.monthly_cnt_exposure) AS BIGINT) AS total_exposure,
       CAST(sum(m.monthly_cnt_conversion) AS BIGINT) AS total_conversion,
       sum(m.monthly_ad_cost_thb) AS ad_cost_thb,
       sum(m.monthly_revenue_thb) AS revenue_thb,
       CASE WHEN sum(m.monthly_ad_cost_thb) > 0 THEN sum(m.monthly_revenue_thb) / sum(m.monthly_ad_cost_thb) END AS roas
FROM report_campaign_monthly m LEFT JOIN dim_campaign c ON m.campaign_id = c.campaign_id
GROUP BY c.channel, m.report_month
