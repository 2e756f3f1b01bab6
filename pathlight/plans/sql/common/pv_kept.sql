pv_kept AS (
    SELECT * FROM pv_fields
    WHERE user_id IS NOT NULL AND access_host IS NOT NULL AND access_host <> ''
      AND event_ts IS NOT NULL AND NOT is_refresh AND host IS NOT NULL AND NOT internal_host
),
pv_lag AS (
    SELECT *, lag(event_ts) OVER (PARTITION BY dt, user_id, device ORDER BY event_ts, log_id) AS prev_ts
    FROM pv_kept
),
pv_sess AS (
    SELECT *,
        CAST(coalesce(date_diff('second', prev_ts, event_ts), 0) AS BIGINT) AS gap_s,
        CAST(sum(CASE WHEN prev_ts IS NOT NULL AND date_diff('second', prev_ts, event_ts) > 1800 THEN 1 ELSE 0 END)
            OVER (PARTITION BY dt, user_id, device ORDER BY event_ts, log_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS BIGINT) AS session_number
    FROM pv_lag
)
