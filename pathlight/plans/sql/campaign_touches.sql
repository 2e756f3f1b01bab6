-- uses: pv_fields, touches
WITH x AS (SELECT 1)
SELECT log_id, dt, user_id, host, utm_source, utm_medium, utm_campaign, touch_ts, last_visit, user_segment
FROM touches
