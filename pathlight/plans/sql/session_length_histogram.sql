-- uses: pv_fields, pv_kept
WITH s AS (
    SELECT dt, count(*) AS v FROM pv_sess GROUP BY dt, user_id, device, session_number
)
SELECT dt,
    CASE WHEN v = 1 THEN '1' WHEN v = 2 THEN '2' WHEN v <= 5 THEN '3-5' WHEN v <= 10 THEN '6-10' ELSE '11+' END AS bucket,
    count(*) AS sessions, CAST(sum(v) AS BIGINT) AS views
FROM s GROUP BY ALL
