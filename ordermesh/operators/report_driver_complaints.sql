-- Drivers with resolved rider complaints, most complaints first.
SELECT p.driver_id, p.cnt_assigned_order, h.total AS total_complainted,
       p.cnt_assigned_order / h.total AS ratio_complaint_total_assign_order,
       h.top AS most_complated_sub_type
FROM driver_profile p
JOIN (
    SELECT driver_id, CAST(sum(f.cnt_issue_sub_type) AS BIGINT) AS total,
           (list(f.issue_sub_type ORDER BY f.cnt_issue_sub_type DESC, f.issue_sub_type)
               FILTER (WHERE f.issue_sub_type IS NOT NULL))[1] AS top
    FROM (SELECT driver_id, unnest(feedback_driver) AS f FROM driver_profile)
    GROUP BY driver_id
) h ON p.driver_id = h.driver_id
ORDER BY total_complainted DESC, p.driver_id
