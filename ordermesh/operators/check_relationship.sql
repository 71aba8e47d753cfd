-- Interactions naming a campaign that does not exist.
SELECT i.interaction_id, i.campaign_id FROM interactions i
WHERE i.campaign_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_campaign c WHERE c.campaign_id = i.campaign_id)
