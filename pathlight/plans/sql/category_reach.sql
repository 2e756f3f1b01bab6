-- uses: clicks, signals
WITH x AS (SELECT 1)
SELECT category, signal_type, count(DISTINCT user_id) AS users, CAST(sum(value) AS BIGINT) AS total,
       max(value) AS max_value, category IN (SELECT depth4 FROM taxonomy) AS in_taxonomy
FROM features GROUP BY ALL
