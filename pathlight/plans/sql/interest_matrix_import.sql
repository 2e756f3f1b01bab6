-- uses: clicks, signals
WITH wanted AS (SELECT * FROM features WHERE value <> 0)
SELECT user_id, category, signal_type, value FROM wanted
