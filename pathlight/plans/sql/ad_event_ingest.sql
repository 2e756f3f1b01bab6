WITH d AS (
    SELECT dt, event_ts, user_id, event, ad_id, position, count(*) AS copies
    FROM ad_events GROUP BY ALL
)
SELECT dt, event_ts, user_id, event, ad_id, position,
       CASE WHEN regexp_full_match(ad_id, '[0-9]+') THEN TRY_CAST(ad_id AS BIGINT) END AS ad_key,
       copies,
       dt <> CAST(event_ts AS DATE) AS late
FROM d
