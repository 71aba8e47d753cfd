-- Drivers, logs, qualified logs and bonus paid per incentive program; each log counted once.
SELECT incentive_program,
       count(DISTINCT driver_id) AS cnt_driver,
       count(DISTINCT log_id) AS cnt_log,
       count(DISTINCT CASE WHEN bonus_qualified THEN log_id END) AS cnt_qualified_log,
       coalesce(sum(CASE WHEN bonus_qualified THEN bonus_amount_thb END), 0) AS total_bonus_paid_thb,
       count(DISTINCT CASE WHEN bonus_qualified THEN log_id END) / NULLIF(count(DISTINCT log_id), 0) AS qualification_ratio
FROM (SELECT DISTINCT * FROM driver_incentives)
GROUP BY incentive_program
