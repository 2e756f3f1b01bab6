clicks AS (
    SELECT *, CASE WHEN regexp_full_match(ad_id, '[0-9]+') THEN TRY_CAST(ad_id AS BIGINT) END AS ad_key
    FROM ad_events
    WHERE event = 'click' AND position IN ('top_banner', 'brand_widget') AND ad_id IS NOT NULL AND ad_id <> ''
      AND user_id IS NOT NULL
      AND regexp_matches(user_id, '[A-Za-z0-9\x{1100}-\x{1112}\x{1161}-\x{3163}\x{AC00}-\x{D7A3}]')
),
catalog AS (
    SELECT ad_id, company,
        CASE WHEN len(string_split(ad_name, '_')) >= 3 THEN string_split(ad_name, '_')[3] END AS campaign_token
    FROM ads WHERE contains(ad_name, 'banner') OR contains(ad_name, 'widget')
),
cdim AS (
    SELECT replace(campaign_name, ' ', '') AS campaign_name, category
    FROM (SELECT DISTINCT campaign_name, category FROM campaigns)
)
