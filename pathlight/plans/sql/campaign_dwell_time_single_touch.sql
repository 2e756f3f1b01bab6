-- uses: pv_fields, touches
WITH one AS (
    SELECT dt, user_id, view_ts,
        max({'t': touch_ts, 'm': utm_medium, 's': utm_source, 'c': utm_campaign, 'h': host, 'g': user_segment}) AS b
    FROM (
        SELECT t.dt, t.user_id, v.view_ts, t.touch_ts, t.utm_medium, t.utm_source, t.utm_campaign, t.host,
               t.user_segment
        FROM touches t JOIN lviews v
          ON v.dt = t.dt AND v.user_id = t.user_id AND v.host = t.host AND t.touch_ts <= v.view_ts
    ) GROUP BY ALL
),
g AS (
    SELECT dt, user_id, b.g AS user_segment, b.s AS utm_source, b.m AS utm_medium, b.c AS utm_campaign, view_ts,
        CAST(coalesce(date_diff('second',
            lag(view_ts) OVER (PARTITION BY dt, user_id, b.s, b.m, b.c ORDER BY view_ts), view_ts), 0) AS BIGINT) AS gap_s
    FROM one
),
um AS (
    SELECT dt, user_id, user_segment, utm_source, utm_medium, utm_campaign, round(sum(gap_s) / 60.0, 0) AS minutes
    FROM g WHERE gap_s > 0 AND gap_s <= 1800 GROUP BY ALL
)
SELECT dt, user_segment, utm_source, utm_medium, utm_campaign, count(DISTINCT user_id) AS users,
       CAST(sum(minutes) AS BIGINT) AS total_minutes, sum(minutes) / count(DISTINCT user_id) AS avg_minutes
FROM um GROUP BY ALL ORDER BY dt, utm_source, utm_medium
