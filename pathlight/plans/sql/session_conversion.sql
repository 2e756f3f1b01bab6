-- uses: pv_fields, pv_kept
WITH once AS (SELECT DISTINCT * EXCLUDE (prev_ts, gap_s) FROM pv_sess),
landed AS (
    SELECT dt, user_id, device, session_number, min({'t': event_ts, 's': service}).s AS landing_service FROM once GROUP BY ALL
),
latest AS (
    SELECT b.purchase_id, b.user_id, b.purchased_at, max(o.event_ts) AS view_ts
    FROM (SELECT DISTINCT * FROM purchases) b JOIN once o ON o.user_id = b.user_id AND o.event_ts <= b.purchased_at GROUP BY ALL
),
placed AS (
    SELECT l.purchase_id, l.user_id, min({'device': o.device, 'dt': o.dt, 'n': o.session_number}) AS s
    FROM latest l JOIN once o ON o.user_id = l.user_id AND o.event_ts = l.view_ts
    WHERE l.purchased_at <= l.view_ts + INTERVAL 1800 SECOND GROUP BY ALL
),
per_session AS (SELECT user_id, s.device AS device, s.dt AS dt, s.n AS session_number, count(*) AS n FROM placed GROUP BY ALL)
SELECT landing_service, device, count(*) AS sessions, count(n) AS converted_sessions, CAST(coalesce(sum(n), 0) AS BIGINT) AS purchases,
       count(n) / count(*) AS conversion_rate
FROM landed LEFT JOIN per_session USING (dt, user_id, device, session_number) GROUP BY landing_service, device
