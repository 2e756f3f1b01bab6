-- uses: pv_fields
WITH d AS (SELECT dt, count(*) AS total FROM page_views GROUP BY dt),
u AS (
    SELECT dt, user_id, count(*) AS views, count(*) FILTER (WHERE device = 'bot') AS bot_views,
           count(DISTINCT url) AS distinct_urls
    FROM pv_fields WHERE user_id IS NOT NULL GROUP BY dt, user_id
)
SELECT u.dt, user_id, views, views / total AS share, bot_views, distinct_urls
FROM u JOIN d USING (dt) WHERE views * 100 >= total * 5
