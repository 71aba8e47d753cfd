-- Drivers' mean ratings on days of an incentive program against their days without any program.
, rated AS (
    SELECT DISTINCT driver_id, rating_id, CAST(rated_at AS DATE) AS day, rating
    FROM rating_history WHERE driver_id IS NOT NULL AND rating IS NOT NULL
),
logged AS (SELECT DISTINCT driver_id, applied_date AS day, incentive_program FROM driver_incentive_logs),
other AS (
    SELECT driver_id, avg(rating) AS rating FROM rated r
    WHERE NOT EXISTS (SELECT 1 FROM logged l WHERE l.driver_id = r.driver_id AND l.day = r.day)
    GROUP BY driver_id
),
own AS (
    SELECT l.incentive_program, r.driver_id, count(*) AS n, avg(r.rating) AS rating
    FROM rated r JOIN logged l ON l.driver_id = r.driver_id AND l.day = r.day
    GROUP BY l.incentive_program, r.driver_id
)
SELECT incentive_program, count(*) AS cnt_driver, CAST(sum(own.n) AS BIGINT) AS cnt_incentive_rating,
       avg(own.rating) AS avg_rating_incentive, avg(other.rating) AS avg_rating_other
FROM own JOIN other ON own.driver_id = other.driver_id
GROUP BY incentive_program
