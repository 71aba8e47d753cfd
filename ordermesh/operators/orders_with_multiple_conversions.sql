-- Orders claimed by two or more distinct conversion interactions.
SELECT order_id,
       count(DISTINCT interaction_id) AS cnt_conversion,
       count(DISTINCT campaign_id) AS cnt_campaign,
       min(interaction_datetime) AS first_conversion_datetime
FROM campaign_interactions
WHERE event_type = 'conversion' AND order_id IS NOT NULL
GROUP BY order_id
HAVING count(DISTINCT interaction_id) >= 2
