-- uses: feeds
WITH x AS (SELECT 1)
SELECT code, rank_group, count(user_id) AS users FROM graded GROUP BY ALL
