-- uses: feeds
WITH bought AS (
    SELECT user_id, count(*) AS n, coalesce(sum(amount), 0) AS paid
    FROM (SELECT DISTINCT * FROM purchases) WHERE purchased_at >= DATE '2031-05-23' AND user_id IS NOT NULL GROUP BY user_id
)
SELECT code, rank_group, count(*) AS users, count(n) AS buyers, CAST(coalesce(sum(n), 0) AS BIGINT) AS purchases,
       CAST(coalesce(sum(paid), 0) AS BIGINT) AS revenue, count(n) / count(*) AS buyer_rate
FROM graded LEFT JOIN bought USING (user_id) GROUP BY ALL
