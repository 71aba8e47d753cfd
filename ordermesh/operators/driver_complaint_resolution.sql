-- Per driver: rider complaints, resolved share, resolution minutes and satisfaction.
SELECT driver_id,
       count(DISTINCT ticket_id) AS cnt_ticket,
       count(DISTINCT CASE WHEN status = 'resolved' THEN ticket_id END) AS cnt_resolved,
       avg(CASE WHEN status = 'resolved' THEN date_diff('minute', opened_datetime, resolved_datetime) END) AS avg_resolve_min,
       avg(CASE WHEN status = 'resolved' THEN csat_score END) AS avg_csat_score
FROM tickets WHERE issue_type = 'rider' AND driver_id IS NOT NULL
GROUP BY driver_id
