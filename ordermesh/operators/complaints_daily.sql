-- Ticket volume, resolution, minutes and compensation per open day, in total and per issue.
SELECT ticket_open_date, coalesce(issue_type, 'all') AS issue_type, coalesce(issue_sub_type, 'all') AS issue_sub_type,
       count(DISTINCT ticket_id) AS cnt_opened_ticket,
       count(DISTINCT CASE WHEN status = 'resolved' THEN ticket_id END) AS cnt_resolved_ticket,
       count(DISTINCT CASE WHEN status IN ('unresolved', 'escalated') THEN ticket_id END) AS cnt_unresolved_ticket,
       CAST(sum(date_diff('minute', opened_datetime, resolved_datetime)) AS BIGINT) AS total_duration_resolve_min,
       sum(date_diff('minute', opened_datetime, resolved_datetime)) / count(DISTINCT ticket_id) AS avg_duration_resolve_min,
       sum(compensation_amount_thb) AS total_compensation_amount_thb
FROM (SELECT *, CAST(opened_datetime AS DATE) AS ticket_open_date FROM tickets) t
GROUP BY GROUPING SETS ((ticket_open_date), (ticket_open_date, issue_type, issue_sub_type))
