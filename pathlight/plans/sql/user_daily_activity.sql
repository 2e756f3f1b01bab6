-- uses: pv_fields, pv_kept
WITH x AS (SELECT 1)
SELECT dt, user_id, count(*) AS views, count(DISTINCT (device, session_number)) AS sessions,
       count(DISTINCT device) AS devices, count(DISTINCT service) AS services,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM pv_sess GROUP BY dt, user_id
