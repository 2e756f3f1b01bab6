touches AS (
    SELECT f.*, event_ts AS touch_ts, h.last_visit,
        CASE WHEN h.last_visit IS NULL THEN 'new'
             WHEN h.last_visit < (f.dt + 1) - 31 THEN 'return' ELSE 'active' END AS user_segment
    FROM pv_fields f LEFT JOIN visitor_history h USING (user_id)
    WHERE f.user_id IS NOT NULL AND f.event_ts IS NOT NULL
      AND f.host IN ('www.hanul.example', 'm.hanul.example')
      AND f.utm_source <> '' AND f.utm_medium <> '' AND f.utm_campaign <> ''
),
lviews AS (
    SELECT dt, user_id, host, event_ts AS view_ts FROM pv_fields
    WHERE user_id IS NOT NULL AND event_ts IS NOT NULL AND host IN ('www.hanul.example', 'm.hanul.example')
),
attributed AS (
    SELECT dt, user_id, utm_medium, view_ts,
        max({'t': touch_ts, 's': utm_source, 'c': utm_campaign, 'h': host, 'g': user_segment}) AS b
    FROM (
        SELECT t.dt, t.user_id, t.utm_medium, v.view_ts, t.touch_ts, t.utm_source, t.utm_campaign, t.host,
               t.user_segment
        FROM touches t JOIN lviews v
          ON v.dt = t.dt AND v.user_id = t.user_id AND v.host = t.host AND t.touch_ts <= v.view_ts
    ) GROUP BY ALL
),
attr AS (
    SELECT dt, user_id, b.g AS user_segment, utm_medium, view_ts, b.s AS utm_source, b.c AS utm_campaign,
           b.t AS touch_ts, b.h AS host
    FROM attributed
),
attr_gaps AS (
    SELECT *,
        CAST(coalesce(date_diff('second',
            lag(view_ts) OVER (PARTITION BY dt, user_id, utm_source, utm_medium, utm_campaign ORDER BY view_ts),
            view_ts), 0) AS BIGINT) AS gap_s
    FROM attr
),
user_minutes AS (
    SELECT dt, user_id, user_segment, utm_source, utm_medium, utm_campaign,
           CAST(sum(gap_s) AS BIGINT) AS seconds, CAST(round(sum(gap_s) / 60.0, 0) AS BIGINT) AS minutes
    FROM attr_gaps WHERE gap_s > 0 AND gap_s <= 1800 GROUP BY ALL
)
