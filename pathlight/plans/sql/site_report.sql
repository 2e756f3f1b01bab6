-- uses: pv_fields, pv_kept
WITH places AS (SELECT DISTINCT host, coalesce(split_part(path, '/', 2), '') AS segment FROM pv_kept),
services AS (
    SELECT p.host, p.segment, r.site, arg_min(r.service, r.rule_id) AS label
    FROM places p JOIN site_rules r
      ON (r.host IS NULL OR r.host = p.host) AND (r.first_segment IS NULL OR r.first_segment = p.segment)
    GROUP BY ALL
),
views AS (
    SELECT s.site, v.dt, v.user_id, v.device, v.event_ts, v.log_id, s.label AS service
    FROM pv_kept v JOIN services s ON s.host = v.host AND s.segment = coalesce(split_part(v.path, '/', 2), '')
),
gaps AS (
    SELECT *, lag(event_ts) OVER (PARTITION BY site, dt, user_id, device ORDER BY event_ts) AS before FROM views
),
numbered AS (
    SELECT *, sum(CASE WHEN date_diff('second', before, event_ts) > 1800 THEN 1 ELSE 0 END)
        OVER (PARTITION BY site, dt, user_id, device ORDER BY event_ts) AS n FROM gaps
),
sess AS (
    SELECT site, dt, min({'t': event_ts, 's': service}).s AS service, count(*) AS views FROM numbered GROUP BY site, dt, user_id, device, n
),
landed AS (
    SELECT site, dt, service, count(*) AS sessions, count(*) FILTER (WHERE views = 1) AS bounces FROM sess GROUP BY ALL
),
traffic AS (SELECT site, dt, service, count(*) AS views, count(DISTINCT user_id) AS visitors FROM views GROUP BY ALL)
SELECT site, dt, service, views, visitors, coalesce(sessions, 0) AS sessions, coalesce(bounces, 0) AS bounces,
       round(100.0::DOUBLE * bounces / sessions, 2) AS bounce_rate
FROM traffic LEFT JOIN landed USING (site, dt, service)
