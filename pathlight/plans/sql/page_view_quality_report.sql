-- uses: pv_fields
WITH once AS (
    SELECT log_id, any_value(dt) AS dt, any_value(user_id) AS user_id, any_value(host) AS host,
           any_value(event_ts) AS event_ts, any_value(stamp_ts) AS stamp_ts, any_value(is_refresh) AS is_refresh,
           any_value(internal_host) AS internal_host, any_value(length(url)) AS url_len, count(*) AS copies
    FROM pv_fields GROUP BY log_id
)
SELECT dt, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS log_ids,
       CAST(sum(copies) - count(*) AS BIGINT) AS replays,
       count(*) FILTER (WHERE user_id IS NULL) AS null_users,
       count(*) FILTER (WHERE host IS NULL) AS bad_urls,
       count(*) FILTER (WHERE event_ts IS NULL) AS bad_stamps,
       count(*) FILTER (WHERE internal_host) AS internal_hosts,
       count(*) FILTER (WHERE CAST(stamp_ts AS DATE) <> dt) AS late,
       count(*) FILTER (WHERE is_refresh) AS refreshes,
       count(*) FILTER (WHERE url_len > 2000) AS long_urls
FROM once GROUP BY dt
