-- Attributed order rows with a NULL late-delivery flag.
SELECT order_id, is_late_delivery FROM attributed_orders WHERE is_late_delivery IS NULL
