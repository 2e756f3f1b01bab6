-- uses: feeds
WITH c AS (SELECT code, rank_group, count(user_id) AS users FROM graded GROUP BY ALL)
SELECT c.code, rank_group, depth1, depth2, depth3, depth4, users FROM c JOIN taxonomy t ON t.code = c.code
