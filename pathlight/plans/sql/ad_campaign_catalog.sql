-- uses: clicks
WITH x AS (SELECT 1)
SELECT ad_id, company, campaign_token FROM catalog
