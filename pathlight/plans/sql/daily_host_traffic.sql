-- uses: pv_fields
WITH x AS (SELECT 1)
SELECT dt, host, count(*) AS views, count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE is_refresh) AS refreshes, count(event_ts) AS timed_views
FROM pv_fields GROUP BY dt, host
