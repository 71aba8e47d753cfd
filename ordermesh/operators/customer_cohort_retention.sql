-- Buyers of each later month among the customers who first bought in a month.
, bought AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', order_datetime) AS DATE) AS month
    FROM order_transactions WHERE order_status = 'completed' AND customer_id IS NOT NULL
),
cohort AS (SELECT customer_id, min(month) AS cohort_month FROM bought GROUP BY customer_id)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, g.month) AS INTEGER) AS month_offset,
       count(DISTINCT c.customer_id) AS cnt_cohort_customer, count(b.customer_id) AS cnt_active_customer,
       count(b.customer_id) / CAST(count(DISTINCT c.customer_id) AS DOUBLE) AS retention_ratio
FROM cohort c
JOIN (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM bought) g
  ON g.month >= c.cohort_month
LEFT JOIN bought b ON b.customer_id = c.customer_id AND b.month = g.month
GROUP BY c.cohort_month, g.month
