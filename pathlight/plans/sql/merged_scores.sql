-- uses: feeds
WITH x AS (SELECT 1)
SELECT user_id, code, pageviews, clicks, score, row_count FROM merged
