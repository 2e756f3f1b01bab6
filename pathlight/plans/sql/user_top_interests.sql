-- uses: clicks, signals
WITH t AS (
    SELECT user_id, category, CAST(sum(value) AS BIGINT) AS total, count(DISTINCT signal_type) AS types
    FROM features GROUP BY ALL
),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY total DESC, category ASC) AS position FROM t)
SELECT user_id, CAST(position AS INTEGER) AS position, category, total, types FROM r WHERE position <= 3
