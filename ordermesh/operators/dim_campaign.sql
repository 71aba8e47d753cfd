-- The dim_campaign detail view as defined above.
SELECT * FROM dim_campaign
