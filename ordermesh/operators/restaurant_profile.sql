-- Per restaurant: order counts and resolved food complaints.
SELECT r.restaurant_id, r.restaurant_name, r.category, r.city, r.average_rating, r.is_active, r.prep_time_min,
       o.cnt_assigned_order, o.cnt_completed_order, f.feedback_restaurant
FROM dim_restaurant r
LEFT JOIN (
    SELECT restaurant_id,
           count(DISTINCT order_id) AS cnt_assigned_order,
           count(DISTINCT CASE WHEN is_net_order THEN order_id END) AS cnt_completed_order
    FROM attributed_orders GROUP BY restaurant_id
) o ON o.restaurant_id = r.restaurant_id
LEFT JOIN (
    SELECT restaurant_id,
           list({'issue_sub_type': issue_sub_type, 'cnt_issue_sub_type': cnt} ORDER BY issue_sub_type NULLS FIRST) AS feedback_restaurant
    FROM (
        SELECT restaurant_id, issue_sub_type, count(DISTINCT ticket_id) AS cnt
        FROM tickets WHERE status = 'resolved' AND issue_type = 'food'
        GROUP BY restaurant_id, issue_sub_type
    ) GROUP BY restaurant_id
) f ON f.restaurant_id = r.restaurant_id
