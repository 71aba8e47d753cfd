-- Restaurants with resolved food complaints, most complaints first.
SELECT p.restaurant_id, p.cnt_assigned_order, h.total AS total_complainted,
       p.cnt_assigned_order / h.total AS ratio_complaint_total_assign_order,
       h.top AS most_complained_sub_type
FROM restaurant_profile p
JOIN (
    SELECT restaurant_id, CAST(sum(f.cnt_issue_sub_type) AS BIGINT) AS total,
           (list(f.issue_sub_type ORDER BY f.cnt_issue_sub_type DESC, f.issue_sub_type)
               FILTER (WHERE f.issue_sub_type IS NOT NULL))[1] AS top
    FROM (SELECT restaurant_id, unnest(feedback_restaurant) AS f FROM restaurant_profile)
    GROUP BY restaurant_id
) h ON p.restaurant_id = h.restaurant_id
ORDER BY total_complainted DESC, p.restaurant_id
