-- Credit of each campaign: every order is shared equally by the touches since its customer's previous order.
SELECT campaign_id, count(*) AS cnt_order, sum(share) AS credited_order, sum(share * total_amount) AS credited_revenue_thb
FROM (
    SELECT o.order_id, o.total_amount, t.campaign_id,
           CASE WHEN t.campaign_id IS NULL THEN 1.0
                ELSE count(*) / CAST(sum(count(*)) OVER (PARTITION BY o.order_id) AS DOUBLE) END AS share
    FROM (
        SELECT *, max(order_datetime) OVER (PARTITION BY customer_id ORDER BY order_datetime
                                            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS previous
        FROM (
            SELECT order_id, customer_id, order_datetime, total_amount FROM order_transactions
            WHERE order_status = 'completed' AND customer_id IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_datetime DESC, total_amount DESC, customer_id) = 1
        )
    ) o
    LEFT JOIN (SELECT DISTINCT interaction_id, customer_id, campaign_id, interaction_datetime FROM campaign_interactions) t
      ON t.customer_id = o.customer_id AND t.interaction_datetime <= o.order_datetime
     AND (o.previous IS NULL OR t.interaction_datetime > o.previous)
    GROUP BY o.order_id, o.total_amount, t.campaign_id
)
GROUP BY campaign_id
