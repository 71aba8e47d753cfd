-- Complaint compensation per restaurant named on tickets.
SELECT restaurant_id,
       count(DISTINCT ticket_id) AS cnt_ticket,
       count(DISTINCT CASE WHEN compensation_amount_thb > 0 THEN ticket_id END) AS cnt_compensated_ticket,
       coalesce(sum(compensation_amount_thb), 0) AS total_compensation_thb
FROM tickets WHERE restaurant_id IS NOT NULL
GROUP BY restaurant_id
