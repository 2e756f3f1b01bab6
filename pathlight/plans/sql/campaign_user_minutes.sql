-- uses: pv_fields, touches
WITH x AS (SELECT 1)
SELECT dt, user_id, user_segment, utm_source, utm_medium, utm_campaign, seconds, minutes FROM user_minutes
