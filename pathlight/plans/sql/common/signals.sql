mapped_usage AS (
    SELECT u.user_id, coalesce(m.category, u.category) AS category, u.value
    FROM service_usage u LEFT JOIN category_mapping m ON u.category = m.source_category
    WHERE u.user_id IS NOT NULL AND u.user_id <> ''
),
service_sig AS (
    SELECT user_id, category, 'Sub service' AS signal_type, CAST(coalesce(sum(value), 0) AS BIGINT) AS value
    FROM mapped_usage WHERE category IS NOT NULL GROUP BY user_id, category
),
ad_combos AS (
    SELECT DISTINCT c.user_id, k.ad_id, d.campaign_name, d.category
    FROM clicks c LEFT JOIN catalog k ON c.ad_key = k.ad_id
    LEFT JOIN cdim d ON k.campaign_token IS NOT DISTINCT FROM d.campaign_name
),
ad_sig AS (
    SELECT a.user_id, a.category, 'Display AD' AS signal_type, a.value
    FROM (SELECT user_id, category, count(*) AS value FROM ad_combos WHERE category IS NOT NULL GROUP BY ALL) a
    JOIN taxonomy t ON t.depth4 = a.category
),
shop_sig AS (
    SELECT s.user_id, coalesce(m.category, s.category_2) AS category, 'Shopping MKTS' AS signal_type,
           count(DISTINCT (s.category_2, s.category_3)) AS value
    FROM shop_logs s LEFT JOIN category_mapping m ON s.category_2 = m.source_category
    WHERE s.user_id IS NOT NULL AND coalesce(m.category, s.category_2) IS NOT NULL
    GROUP BY ALL
),
features AS (
    SELECT user_id, category, signal_type, CAST(sum(value) AS BIGINT) AS value
    FROM (SELECT * FROM service_sig UNION ALL SELECT * FROM ad_sig UNION ALL SELECT * FROM shop_sig)
    WHERE user_id IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL
)
