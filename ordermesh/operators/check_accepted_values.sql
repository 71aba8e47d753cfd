-- Customer segments outside the allowed list.
SELECT customer_segment, count(*) AS n_records FROM dim_customer
WHERE customer_segment IS NOT NULL AND customer_segment NOT IN ('new', 'churn_risk', 'loyal', 'inactive')
GROUP BY customer_segment
