-- uses: pv_fields, pv_kept
WITH seen AS (SELECT DISTINCT user_id, dt FROM pv_kept),
cohort AS (
    SELECT user_id, cohort_dt,
        CASE WHEN last_visit IS NULL THEN 'new' WHEN last_visit < (cohort_dt + 1) - 31 THEN 'return' ELSE 'active' END AS user_segment
    FROM (SELECT user_id, min(dt) AS cohort_dt FROM seen GROUP BY user_id) LEFT JOIN visitor_history USING (user_id)
),
sizes AS (SELECT cohort_dt, user_segment, count(*) AS cohort_users FROM cohort GROUP BY ALL)
SELECT cohort_dt, user_segment, CAST(dt - cohort_dt AS INTEGER) AS days_later, count(*) AS users,
       any_value(cohort_users) AS cohort_users, count(*) / any_value(cohort_users) AS retention
FROM seen JOIN cohort USING (user_id) JOIN sizes USING (cohort_dt, user_segment)
GROUP BY ALL
