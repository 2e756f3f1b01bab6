-- uses: clicks, signals
WITH x AS (SELECT 1)
SELECT * FROM ad_sig
