-- uses: pv_fields
WITH x AS (SELECT 1)
SELECT log_id, dt, user_id, host, path, utm_source, utm_medium, utm_campaign, event_ts, device, is_refresh
FROM pv_fields
