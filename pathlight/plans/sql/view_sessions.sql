-- uses: pv_fields, pv_kept
WITH x AS (SELECT 1)
SELECT log_id, dt, user_id, device, event_ts, gap_s, session_number,
       user_id || '_' || CAST(session_number AS VARCHAR) AS session_id
FROM pv_sess
