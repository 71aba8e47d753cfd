-- Per driver: workload, response and delivery seconds, late orders and resolved rider complaints.
SELECT d.driver_id, d.join_date, d.vehicle_type, d.region, d.is_active, d.driver_rating, d.bonus_tier,
       o.cnt_assigned_order, o.cnt_completed_order, o.avg_resp_accepted_order_sec,
       o.avg_duration_create_complete_sec, o.cnt_late_delivery, f.feedback_driver
FROM dim_driver d
LEFT JOIN (
    SELECT a.driver_id,
           count(DISTINCT a.order_id) AS cnt_assigned_order,
           count(DISTINCT CASE WHEN a.is_net_order THEN a.order_id END) AS cnt_completed_order,
           avg(date_diff('second', m.order_created_datetime, m.order_accepted_datetime)) AS avg_resp_accepted_order_sec,
           avg(date_diff('second', m.order_created_datetime, m.order_completed_datetime)) AS avg_duration_create_complete_sec,
           count(DISTINCT CASE WHEN a.is_late_delivery THEN a.order_id END) AS cnt_late_delivery
    FROM attributed_orders a LEFT JOIN order_milestones m ON a.order_id = m.order_id
    GROUP BY a.driver_id
) o ON o.driver_id = d.driver_id
LEFT JOIN (
    SELECT driver_id,
           list({'issue_sub_type': issue_sub_type, 'cnt_issue_sub_type': cnt} ORDER BY issue_sub_type NULLS FIRST) AS feedback_driver
    FROM (
        SELECT driver_id, issue_sub_type, count(DISTINCT ticket_id) AS cnt
        FROM tickets WHERE status = 'resolved' AND issue_type = 'rider'
        GROUP BY driver_id, issue_sub_type
    ) GROUP BY driver_id
) f ON f.driver_id = d.driver_id
