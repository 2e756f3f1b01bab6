-- uses: pv_fields, touches
WITH x AS (SELECT 1)
SELECT dt, user_segment, utm_source, utm_medium, utm_campaign, count(DISTINCT user_id) AS users,
       CAST(sum(minutes) AS BIGINT) AS total_minutes, sum(minutes) / count(DISTINCT user_id) AS avg_minutes
FROM user_minutes GROUP BY ALL ORDER BY dt, utm_source, utm_medium
