-- uses: pv_fields, pv_kept
WITH sess AS (
    SELECT dt, min({'t': event_ts, 's': service, 'u': url, 'h': host, 'a': utm_source, 'b': utm_medium, 'c': utm_campaign}) AS f,
           count(*) AS views
    FROM pv_sess GROUP BY dt, user_id, device, session_number
)
SELECT dt, f.a AS utm_source, f.b AS utm_medium, f.c AS utm_campaign, count(*) AS sessions,
       count(*) FILTER (WHERE views = 1) AS bounces,
       round(100.0::DOUBLE * count(*) FILTER (WHERE views = 1) / count(*), 2) AS bounce_rate
FROM sess
WHERE f.h IN ('www.hanul.example', 'm.hanul.example') AND f.a <> '' AND f.b <> '' AND f.c <> ''
GROUP BY ALL
