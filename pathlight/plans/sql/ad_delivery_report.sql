WITH e AS (SELECT *, CASE WHEN regexp_full_match(ad_id, '[0-9]+') THEN TRY_CAST(ad_id AS BIGINT) END AS ad_key
           FROM ad_events)
SELECT dt, position, event, count(*) AS events, count(DISTINCT user_id) AS users, count(DISTINCT ad_key) AS ads,
       count(*) FILTER (WHERE ad_key IS NULL OR ad_key NOT IN (SELECT ad_id FROM ads)) AS unknown_ad_events
FROM e GROUP BY ALL
