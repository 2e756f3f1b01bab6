-- uses: pv_fields, touches
WITH x AS (SELECT 1)
SELECT dt, user_id, user_segment, utm_medium, view_ts, utm_source, utm_campaign, touch_ts, host FROM attr
