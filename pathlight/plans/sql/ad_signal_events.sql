-- uses: clicks
WITH d AS (SELECT DISTINCT campaign_name, category FROM cdim WHERE category IS NOT NULL),
m AS (
    SELECT c.user_id, d.category
    FROM clicks c JOIN catalog k ON c.ad_key = k.ad_id JOIN d ON k.campaign_token = d.campaign_name
    WHERE d.category IN (SELECT depth4 FROM taxonomy)
)
SELECT user_id, category, 'Display AD' AS signal_type, count(*) AS value FROM m GROUP BY ALL
