-- uses: clicks, signals, scores
WITH x AS (SELECT 1)
SELECT user_id, code, score, grade, signal_type, dt FROM scores
