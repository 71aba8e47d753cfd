-- Net orders and revenue per delivery zone and payment method.
SELECT delivery_zone, payment_method,
       count(DISTINCT order_id) AS net_orders,
       sum(total_amount_thb) AS net_revenue_thb
FROM attributed_orders
WHERE is_net_order
GROUP BY delivery_zone, payment_method
