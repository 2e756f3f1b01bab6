-- uses: pv_fields, pv_kept
WITH sess AS (
    SELECT dt, user_id, session_number, min({'t': event_ts, 's': service}).s AS service, count(*) AS views
    FROM pv_sess GROUP BY dt, user_id, session_number
)
SELECT dt, service, count(*) AS sessions, count(*) FILTER (WHERE views = 1) AS bounces,
       round(100.0::DOUBLE * count(*) FILTER (WHERE views = 1) / count(*), 2) AS bounce_rate
FROM sess GROUP BY dt, service ORDER BY dt, service
