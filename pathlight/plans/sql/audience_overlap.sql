-- uses: feeds
WITH g AS (SELECT user_id, code FROM graded WHERE rank_group = 1),
n AS (SELECT code, count(*) AS n FROM g GROUP BY code),
p AS (
    SELECT a.code AS code_a, b.code AS code_b, count(*) AS shared
    FROM g a JOIN g b ON a.user_id = b.user_id AND a.code < b.code GROUP BY ALL
)
SELECT code_a, code_b, shared, na.n AS users_a, nb.n AS users_b, shared / (na.n + nb.n - shared) AS jaccard
FROM p JOIN n na ON na.code = code_a JOIN n nb ON nb.code = code_b
