WITH listed AS (SELECT DISTINCT user_id FROM excluded_users WHERE user_id IS NOT NULL),
held AS (
    SELECT 'page_views' AS table_name, user_id FROM page_views
    UNION ALL
    SELECT 'visitor_history' AS table_name, user_id FROM visitor_history
    UNION ALL
    SELECT 'service_usage' AS table_name, user_id FROM service_usage
    UNION ALL
    SELECT 'ad_events' AS table_name, user_id FROM ad_events
    UNION ALL
    SELECT 'shop_logs' AS table_name, user_id FROM shop_logs
    UNION ALL
    SELECT 'score_feed_a' AS table_name, user_id FROM score_feed_a
    UNION ALL
    SELECT 'score_feed_b' AS table_name, user_id FROM score_feed_b
    UNION ALL
    SELECT 'score_feed_past' AS table_name, user_id FROM score_feed_past
    UNION ALL
    SELECT 'purchases' AS table_name, user_id FROM purchases
)
SELECT table_name,
       count(*) AS rows_before,
       count(l.user_id) AS rows_removed,
       count(*) - count(l.user_id) AS rows_after,
       count(DISTINCT l.user_id) AS users_removed
FROM held LEFT JOIN listed l USING (user_id)
GROUP BY table_name
