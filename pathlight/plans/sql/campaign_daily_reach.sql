-- uses: pv_fields, touches
WITH x AS (SELECT 1)
SELECT dt, utm_source, utm_medium, utm_campaign, count(*) AS touches, count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (WHERE user_segment = 'new') AS new_users,
       count(DISTINCT user_id) FILTER (WHERE user_segment = 'active') AS active_users,
       count(DISTINCT user_id) FILTER (WHERE user_segment = 'return') AS return_users
FROM touches GROUP BY ALL
