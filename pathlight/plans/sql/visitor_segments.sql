WITH d AS (SELECT dt, user_id, count(*) AS views FROM page_views WHERE user_id IS NOT NULL GROUP BY ALL)
SELECT d.dt, d.user_id, h.last_visit, CAST((d.dt + 1) - h.last_visit AS INTEGER) AS days_since,
    CASE WHEN h.last_visit IS NULL THEN 'new'
         WHEN h.last_visit < (d.dt + 1) - 31 THEN 'return' ELSE 'active' END AS user_segment, views
FROM d LEFT JOIN visitor_history h USING (user_id)
