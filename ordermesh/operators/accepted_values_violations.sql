-- Values outside the allowed lists of the declared accepted-values rules.
    SELECT 'dim_campaign.campaign_type' AS rule, CAST(campaign_type AS VARCHAR) AS value, count(*) AS n_records FROM dim_campaign
    WHERE campaign_type IS NOT NULL AND campaign_type NOT IN ('seasonal', 'retargeting', 'acquisition', 'loyalty') GROUP BY campaign_type
UNION ALL
    SELECT 'dim_campaign.objective' AS rule, CAST(objective AS VARCHAR) AS value, count(*) AS n_records FROM dim_campaign
    WHERE objective IS NOT NULL AND objective NOT IN ('increase_orders', 'boost_new_customers', 'reactivate_lapsed') GROUP BY objective
UNION ALL
    SELECT 'dim_campaign.channel' AS rule, CAST(channel AS VARCHAR) AS value, count(*) AS n_records FROM dim_campaign
    WHERE channel IS NOT NULL AND channel NOT IN ('google', 'tiktok', 'facebook', 'email') GROUP BY channel
UNION ALL
    SELECT 'dim_campaign.cost_model' AS rule, CAST(cost_model AS VARCHAR) AS value, count(*) AS n_records FROM dim_campaign
    WHERE cost_model IS NOT NULL AND cost_model NOT IN ('cpa', 'cpc', 'cpv', 'cpm') GROUP BY cost_model
UNION ALL
    SELECT 'dim_campaign.targeting_strategy' AS rule, CAST(targeting_strategy AS VARCHAR) AS value, count(*) AS n_records FROM dim_campaign
    WHERE targeting_strategy IS NOT NULL AND targeting_strategy NOT IN ('broad', 'lookalike', 'custom') GROUP BY targeting_strategy
UNION ALL
    SELECT 'interactions.event_type' AS rule, CAST(event_type AS VARCHAR) AS value, count(*) AS n_records FROM interactions
    WHERE event_type IS NOT NULL AND event_type NOT IN ('conversion', 'click', 'impression') GROUP BY event_type
UNION ALL
    SELECT 'interactions.platform' AS rule, CAST(platform AS VARCHAR) AS value, count(*) AS n_records FROM interactions
    WHERE platform IS NOT NULL AND platform NOT IN ('google', 'facebook', 'tiktok') GROUP BY platform
UNION ALL
    SELECT 'interactions.device_type' AS rule, CAST(device_type AS VARCHAR) AS value, count(*) AS n_records FROM interactions
    WHERE device_type IS NOT NULL AND device_type NOT IN ('web', 'ios', 'android') GROUP BY device_type
UNION ALL
    SELECT 'dim_customer.customer_segment' AS rule, CAST(customer_segment AS VARCHAR) AS value, count(*) AS n_records FROM dim_customer
    WHERE customer_segment IS NOT NULL AND customer_segment NOT IN ('new', 'churn_risk', 'loyal', 'inactive') GROUP BY customer_segment
UNION ALL
    SELECT 'dim_customer.gender' AS rule, CAST(gender AS VARCHAR) AS value, count(*) AS n_records FROM dim_customer
    WHERE gender IS NOT NULL AND gender NOT IN (0, 1, 2) GROUP BY gender
UNION ALL
    SELECT 'dim_driver.region' AS rule, CAST(region AS VARCHAR) AS value, count(*) AS n_records FROM dim_driver
    WHERE region IS NOT NULL AND region NOT IN ('metro', 'central', 'north', 'east', 'south') GROUP BY region
