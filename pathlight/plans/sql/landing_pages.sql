-- uses: pv_fields, pv_kept
WITH sess AS (
    SELECT dt, user_id, device, session_number,
           min({'t': event_ts, 's': service, 'u': url}) AS f, count(*) AS views
    FROM pv_sess GROUP BY dt, user_id, device, session_number
)
SELECT dt, user_id, device, session_number, f.t AS landing_ts, f.s AS landing_service, f.u AS landing_url, views
FROM sess
