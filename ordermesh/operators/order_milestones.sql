-- The order_milestones detail view as defined above.
SELECT * FROM order_milestones
