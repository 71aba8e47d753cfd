-- Mean resolution minutes and satisfaction of resolved tickets per issue type and subtype.
SELECT issue_type, issue_sub_type,
       avg(date_diff('minute', opened_datetime, resolved_datetime)) AS avg_duration_resolve_min,
       avg(csat_score) AS avg_csat_score
FROM tickets WHERE status = 'resolved'
GROUP BY issue_type, issue_sub_type
