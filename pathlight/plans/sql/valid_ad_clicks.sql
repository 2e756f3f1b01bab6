-- uses: clicks
WITH x AS (SELECT 1)
SELECT dt, event_ts, user_id, ad_id, position, ad_key FROM clicks
