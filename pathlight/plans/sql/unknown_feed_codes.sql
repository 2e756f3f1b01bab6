-- uses: feeds
WITH u AS (
    SELECT code, count(*) AS row_count, count(DISTINCT user_id) AS users FROM feeds
    WHERE code NOT IN (SELECT code FROM taxonomy) GROUP BY code
)
SELECT code, row_count, users, CASE WHEN length(code) < 8 THEN lpad(code, 8, '0') ELSE code END AS padded,
       (CASE WHEN length(code) < 8 THEN lpad(code, 8, '0') ELSE code END) IN (SELECT code FROM taxonomy) AS fixable
FROM u
