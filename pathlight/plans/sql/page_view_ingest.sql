-- uses: pv_fields
WITH v AS (
    SELECT DISTINCT log_id, dt, user_id, url, access_host, user_agent, received_at, host, path,
           utm_source, utm_medium, utm_campaign, event_ts, stamp_ts, device, is_refresh
    FROM pv_fields
    WHERE host IS NOT NULL AND event_ts IS NOT NULL
)
SELECT * FROM v
