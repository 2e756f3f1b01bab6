pv_parsed AS (
    SELECT p.*,
        CASE WHEN regexp_matches(url, '^https?://') THEN regexp_extract(url, '^https?://([^/?#:]*)', 1) END AS host,
        CASE WHEN regexp_matches(url, '^https?://') THEN regexp_extract(url, '^https?://[^/?#:]*(?::[^/?#]*)?(/[^?#]*)?', 1) END AS path,
        CASE WHEN regexp_matches(url, '^https?://') THEN regexp_extract(url, '^[^?#]*\?([^#]*)', 1) END AS q,
        substring(regexp_extract(access_time, '([^/]*)$', 1), 6, 8) AS clock,
        CASE
            WHEN contains(lower(user_agent), 'bot') OR contains(lower(user_agent), 'crawler')
                OR contains(lower(user_agent), 'spider') OR contains(lower(user_agent), 'python-requests') THEN 'bot'
            WHEN contains(lower(user_agent), 'ipad') OR contains(lower(user_agent), 'tablet')
                OR contains(lower(user_agent), 'tab-') THEN 'tablet'
            WHEN contains(lower(user_agent), 'mobile') OR contains(lower(user_agent), 'iphone')
                OR contains(lower(user_agent), 'android') THEN 'mobile'
            WHEN contains(lower(user_agent), 'windows') OR contains(lower(user_agent), 'macintosh')
                OR contains(lower(user_agent), 'x11') THEN 'desktop'
            ELSE 'unknown' END AS device,
        CASE WHEN json_valid(raw_json)
            THEN coalesce(json_extract_string(raw_json, '$.properties.refresh') = 'true', false)
            ELSE false END AS is_refresh,
        CASE WHEN regexp_matches(access_time, '^\[[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN try_strptime(regexp_extract(access_time, '^\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2})', 1),
                              '%d/%b/%Y:%H:%M:%S') END AS stamp_ts
    FROM page_views p
),
pv_fields AS (
    SELECT *,
        CASE WHEN regexp_matches(q, '(^|&)utm_source=') THEN regexp_extract(q, '(?:^|&)utm_source=([^&]*)', 1) END AS utm_source,
        CASE WHEN regexp_matches(q, '(^|&)utm_medium=') THEN regexp_extract(q, '(?:^|&)utm_medium=([^&]*)', 1) END AS utm_medium,
        CASE WHEN regexp_matches(q, '(^|&)utm_campaign=') THEN regexp_extract(q, '(?:^|&)utm_campaign=([^&]*)', 1) END AS utm_campaign,
        CASE WHEN regexp_full_match(clock, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN CAST(strftime(dt, '%Y-%m-%d') || ' ' || clock AS TIMESTAMP) END AS event_ts,
        CASE
            WHEN host IN ('www.hanul.example', 'm.hanul.example') THEN 'www'
            WHEN host = 'news.hanul.example' THEN 'news'
            WHEN host = 'shop.hanul.example' THEN 'shop'
            WHEN host = 'search.hanul.example' THEN 'search'
            WHEN host = 'hub.hanul.example' AND split_part(path, '/', 2) = 'm' THEN 'hub'
            ELSE 'others' END AS service,
        coalesce(host LIKE 'dev-%' OR host LIKE 'pip-%' OR host LIKE '%preview%', false) AS internal_host
    FROM pv_parsed
)
