-- Ad spend so far against each campaign's budget; each interaction counted once.
SELECT c.campaign_id, c.budget, coalesce(s.spent, 0) AS spent_thb,
       CASE WHEN c.budget > 0 THEN coalesce(s.spent, 0) / c.budget END AS utilization_ratio,
       CASE WHEN c.budget > 0 THEN coalesce(s.spent, 0) / c.budget > 1 END AS over_budget
FROM campaign_master c
LEFT JOIN (
    SELECT campaign_id, sum(ad_cost) AS spent
    FROM (SELECT DISTINCT * FROM campaign_interactions)
    GROUP BY campaign_id
) s ON c.campaign_id = s.campaign_id
