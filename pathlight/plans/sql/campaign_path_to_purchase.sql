-- uses: pv_fields, touches
WITH once AS (SELECT DISTINCT log_id, user_id, touch_ts, utm_source, utm_medium, utm_campaign FROM touches),
paths AS (
    SELECT b.purchase_id, b.user_id, b.purchased_at, count(*) AS touches,
           min({'t': touch_ts, 'a': utm_source, 'b': utm_medium, 'c': utm_campaign}) AS f
    FROM (SELECT DISTINCT * FROM purchases) b JOIN once t ON t.user_id = b.user_id AND t.touch_ts <= b.purchased_at
    GROUP BY ALL
)
SELECT purchase_id, user_id, purchased_at, f.t AS first_touch_ts, f.a AS utm_source, f.b AS utm_medium, f.c AS utm_campaign, touches,
       CAST(date_diff('day', CAST(f.t AS DATE), CAST(purchased_at AS DATE)) AS INT) AS days
FROM paths
