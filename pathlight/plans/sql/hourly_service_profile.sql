-- uses: pv_fields, pv_kept
WITH x AS (SELECT 1)
SELECT service, CAST(hour(event_ts) AS INTEGER) AS hour, count(*) AS views, count(DISTINCT user_id) AS users,
       count(DISTINCT dt) AS days, count(*) / count(DISTINCT dt) AS views_per_day
FROM pv_kept GROUP BY ALL
