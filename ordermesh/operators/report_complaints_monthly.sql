-- Monthly roll-up of the daily complaint summary; minutes per resolved ticket.
SELECT CAST(date_trunc('month', ticket_open_date) AS DATE) AS report_month, issue_type, issue_sub_type,
       CAST(sum(cnt_opened_ticket) AS BIGINT) AS total_opened_ticket,
       sum(total_duration_resolve_min) / NULLIF(sum(cnt_resolved_ticket), 0) AS avg_time_taken_to_resolve_min,
       CAST(sum(cnt_unresolved_ticket) AS BIGINT) AS total_unresolved_ticket,
       sum(total_compensation_amount_thb) AS total_compensation_amount_thb
FROM complaints_daily
GROUP BY 1, 2, 3
