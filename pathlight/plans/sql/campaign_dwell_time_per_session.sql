-- uses: pv_fields, touches
WITH s AS (
    SELECT *, sum(CASE WHEN gap_s > 1800 THEN 1 ELSE 0 END) OVER (
        PARTITION BY dt, user_id, utm_source, utm_medium, utm_campaign ORDER BY view_ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_number
    FROM attr_gaps
),
sm AS (
    SELECT dt, user_id, user_segment, utm_source, utm_medium, utm_campaign, session_number,
           round(sum(gap_s) / 60.0, 0) AS m
    FROM s WHERE gap_s > 0 AND gap_s <= 1800 GROUP BY ALL
),
um AS (SELECT dt, user_id, user_segment, utm_source, utm_medium, utm_campaign, sum(m) AS minutes FROM sm GROUP BY ALL)
SELECT dt, user_segment, utm_source, utm_medium, utm_campaign, count(DISTINCT user_id) AS users,
       CAST(sum(minutes) AS BIGINT) AS total_minutes, sum(minutes) / count(DISTINCT user_id) AS avg_minutes
FROM um GROUP BY ALL ORDER BY dt, utm_source, utm_medium
