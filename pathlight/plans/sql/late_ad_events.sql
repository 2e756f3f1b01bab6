WITH x AS (SELECT 1)
SELECT dt, CAST(event_ts AS DATE) AS event_date, count(*) AS events, count(*) FILTER (WHERE event = 'click') AS clicks
FROM ad_events WHERE CAST(event_ts AS DATE) <> dt GROUP BY ALL
