WITH x AS (SELECT 1)
SELECT log_id, any_value(dt) AS dt, any_value(user_id) AS user_id, any_value(url) AS url,
       any_value(access_host) AS access_host, any_value(access_time) AS access_time,
       any_value(user_agent) AS user_agent, any_value(raw_json) AS raw_json,
       any_value(received_at) AS received_at, count(*) AS copies
FROM page_views GROUP BY log_id
