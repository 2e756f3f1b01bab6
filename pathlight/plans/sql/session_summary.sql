-- uses: pv_fields, pv_kept
WITH sess AS (
    SELECT dt, user_id, device, session_number,
           min({'t': event_ts, 's': service}) AS f,
           max(event_ts) AS end_ts,
           count(*) AS views, count(DISTINCT service) AS distinct_services
    FROM pv_sess GROUP BY dt, user_id, device, session_number
),
last AS (
    SELECT s.dt, s.user_id, s.device, s.session_number, min(p.service) AS last_service
    FROM sess s JOIN pv_sess p
      ON p.dt = s.dt AND p.user_id = s.user_id AND p.device = s.device
     AND p.session_number = s.session_number AND p.event_ts = s.end_ts
    GROUP BY ALL
)
SELECT s.dt, s.user_id, s.device, s.session_number, f.t AS start_ts, end_ts,
       CAST(date_diff('second', f.t, end_ts) AS BIGINT) AS duration_s, views, distinct_services,
       f.s AS first_service, l.last_service
FROM sess s JOIN last l USING (dt, user_id, device, session_number)
