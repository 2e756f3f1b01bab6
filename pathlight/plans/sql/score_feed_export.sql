-- uses: clicks, signals, scores
WITH x AS (SELECT 1)
SELECT user_id, code, score, grade, signal_type,
       CAST(CASE WHEN signal_type IN ('Display AD', 'Shopping MKTS') THEN value ELSE 0 END AS BIGINT) AS clicks,
       CAST(CASE WHEN signal_type = 'Sub service' THEN value ELSE 0 END AS BIGINT) AS pageviews, dt
FROM scores
