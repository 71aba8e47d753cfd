-- Campaigns whose budget is not positive.
SELECT campaign_id, budget FROM dim_campaign WHERE NOT (budget > 0)
