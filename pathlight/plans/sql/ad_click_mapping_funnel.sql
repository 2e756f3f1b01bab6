-- uses: clicks
WITH d AS (SELECT DISTINCT campaign_name, category FROM cdim WHERE category IS NOT NULL),
c AS (
    SELECT c.dt, k.ad_id AS kad, k.campaign_token AS tok,
        EXISTS (SELECT 1 FROM d WHERE d.campaign_name = k.campaign_token) AS has_cat,
        EXISTS (SELECT 1 FROM d WHERE d.campaign_name = k.campaign_token
                AND d.category IN (SELECT depth4 FROM taxonomy)) AS in_tax
    FROM clicks c LEFT JOIN catalog k ON c.ad_key = k.ad_id
)
SELECT dt, count(*) AS clicks, count(kad) AS with_ad, count(tok) AS with_token,
       count(*) FILTER (WHERE has_cat) AS with_category, count(*) FILTER (WHERE in_tax) AS in_taxonomy
FROM c GROUP BY dt
