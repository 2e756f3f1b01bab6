-- uses: pv_fields
WITH g AS (
    SELECT dt, device, count(*) AS views, count(DISTINCT user_id) AS users,
           count(*) FILTER (WHERE user_id IS NULL) AS anonymous_views
    FROM pv_fields GROUP BY dt, device
)
SELECT dt, device, views, users, anonymous_views, views / sum(views) OVER (PARTITION BY dt) AS share FROM g
