-- Bonus paid to each driver across programs; each log counted once.
SELECT driver_id,
       count(DISTINCT incentive_program) AS cnt_program,
       count(DISTINCT log_id) AS cnt_log,
       count(DISTINCT CASE WHEN bonus_qualified THEN log_id END) AS cnt_qualified_log,
       coalesce(sum(CASE WHEN bonus_qualified THEN bonus_amount_thb END), 0) AS total_bonus_paid_thb,
       min(applied_date) AS first_applied_date,
       max(applied_date) AS last_applied_date
FROM (SELECT DISTINCT * FROM driver_incentives)
WHERE driver_id IS NOT NULL
GROUP BY driver_id
