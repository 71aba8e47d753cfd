-- Every ticket's status at the end of every day since it was first logged, counted per day and status.
, ranked AS (
    SELECT ticket_id, status, status_datetime, CAST(status_datetime AS DATE) AS day,
           CASE status WHEN 'open' THEN 0 WHEN 'in_progress' THEN 1 ELSE 2 END AS rank
    FROM support_ticket_status_logs
),
daily AS (
    SELECT ticket_id, day, status FROM ranked
    QUALIFY row_number() OVER (PARTITION BY ticket_id, day ORDER BY status_datetime DESC, rank DESC, status DESC) = 1
),
spans AS (
    SELECT *, lead(day) OVER (PARTITION BY ticket_id ORDER BY day) AS until,
           lag(status) OVER (PARTITION BY ticket_id ORDER BY day) AS previous
    FROM daily
)
SELECT c.day AS report_date, s.status, count(*) AS cnt_ticket,
       count(*) FILTER (WHERE c.day = s.day AND s.previous IS DISTINCT FROM s.status) AS cnt_entered_ticket
FROM spans s
JOIN (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM daily) c
  ON c.day >= s.day AND (s.until IS NULL OR c.day < s.until)
GROUP BY c.day, s.status
