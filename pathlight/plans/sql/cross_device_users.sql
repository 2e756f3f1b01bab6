-- uses: pv_fields, pv_kept
WITH x AS (SELECT 1)
SELECT dt, count(DISTINCT user_id) AS users,
       (SELECT count(*) FROM (SELECT user_id FROM pv_sess q WHERE q.dt = p.dt GROUP BY user_id HAVING count(DISTINCT device) >= 2)) AS multi_device_users,
       count(DISTINCT (user_id, device, session_number)) AS device_sessions,
       count(DISTINCT (user_id, session_number)) AS merged_sessions
FROM pv_sess p GROUP BY dt
