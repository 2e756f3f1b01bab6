-- uses: pv_fields, touches
WITH bought AS (SELECT DISTINCT * FROM purchases),
credited AS (
    SELECT b.purchase_id, b.purchased_at, b.user_id, b.amount,
           max({'t': touch_ts, 'a': utm_source, 'b': utm_medium, 'c': utm_campaign, 'g': user_segment}) AS touch
    FROM bought b LEFT JOIN touches t ON t.user_id = b.user_id AND t.touch_ts <= b.purchased_at
    GROUP BY ALL
)
SELECT CAST(purchased_at AS DATE) AS dt, CASE WHEN touch.t IS NOT NULL THEN touch.g END AS user_segment,
       touch.a AS utm_source, touch.b AS utm_medium, touch.c AS utm_campaign,
       count(*) AS purchases, count(DISTINCT user_id) AS buyers, CAST(coalesce(sum(amount), 0) AS BIGINT) AS revenue
FROM credited GROUP BY ALL
