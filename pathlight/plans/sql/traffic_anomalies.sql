-- uses: pv_fields, pv_kept
WITH sess AS (
    SELECT dt, user_id, device, session_number, min({'t': event_ts, 's': service}).s AS service FROM pv_sess GROUP BY ALL
),
daily AS (SELECT dt, service, count(*) AS n FROM sess GROUP BY ALL),
grid AS (
    SELECT d.dt, s.service, coalesce(n, 0) AS sessions
    FROM (SELECT DISTINCT dt FROM daily) d CROSS JOIN (SELECT DISTINCT service FROM daily) s LEFT JOIN daily USING (dt, service)
),
base AS (
    SELECT *, list(sessions) OVER (PARTITION BY service, dayofweek(dt) ORDER BY dt ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS b FROM grid
),
mid AS (SELECT *, CASE WHEN len(b) >= 3 THEN CAST(list_median(b) AS DOUBLE) END AS expected FROM base),
wide AS (
    SELECT *, CASE WHEN expected IS NOT NULL
                   THEN greatest(1.0::DOUBLE, sqrt(expected), CAST(list_median([abs(x - expected) FOR x IN b]) AS DOUBLE)) END AS spread FROM mid
)
SELECT dt, service, sessions, expected, spread, coalesce(abs(sessions - expected) > 4 * spread, false) AS unusual FROM wide
