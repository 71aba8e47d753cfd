-- Net orders each complaining customer placed after the first complaint.
SELECT f.customer_id, f.first_complaint_datetime,
       coalesce(a.n, 0) AS net_orders_after,
       coalesce(a.n, 0) > 0 AS ordered_again,
       coalesce(a.spend, 0) AS spend_after_thb
FROM (
    SELECT customer_id, min(opened_datetime) AS first_complaint_datetime
    FROM tickets WHERE customer_id IS NOT NULL GROUP BY customer_id
) f
LEFT JOIN (
    SELECT customer_id, count(*) AS n, sum(amount) AS spend
    FROM (
        SELECT o.customer_id, o.order_id, max(o.total_amount_thb) AS amount
        FROM attributed_orders o
        JOIN (SELECT customer_id, min(opened_datetime) AS fc FROM tickets
              WHERE customer_id IS NOT NULL GROUP BY customer_id) c
          ON o.customer_id = c.customer_id
        WHERE o.is_net_order AND o.order_datetime > c.fc
        GROUP BY o.customer_id, o.order_id
    ) GROUP BY customer_id
) a ON f.customer_id = a.customer_id
