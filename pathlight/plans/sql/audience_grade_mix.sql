-- uses: feeds
WITH x AS (SELECT 1)
SELECT code, rank_group < 0 AS inactive, CAST(grade AS INTEGER) AS grade, count(*) AS users,
       count(*) FILTER (WHERE scaled_score IS NULL) AS null_scores, avg(scaled_score) AS mean_scaled
FROM graded GROUP BY ALL
