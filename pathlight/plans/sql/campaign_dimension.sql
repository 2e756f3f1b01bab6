-- uses: clicks
WITH x AS (SELECT 1)
SELECT campaign_name, category FROM cdim
