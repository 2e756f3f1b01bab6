-- uses: clicks
WITH once AS (SELECT DISTINCT * FROM clicks WHERE ad_key IN (SELECT ad_id FROM ads)),
credited AS (
    SELECT b.purchase_id, b.user_id, b.amount, max({'t': event_ts, 'a': ad_key}).a AS ad_id
    FROM (SELECT DISTINCT * FROM purchases) b JOIN once c ON c.user_id = b.user_id AND c.event_ts <= b.purchased_at GROUP BY ALL
),
clicked AS (SELECT ad_key AS ad_id, count(*) AS clicks, count(DISTINCT user_id) AS clickers FROM once GROUP BY ALL),
sold AS (SELECT ad_id, count(*) AS purchases, count(DISTINCT user_id) AS buyers, sum(amount) AS revenue FROM credited GROUP BY ALL)
SELECT ad_id, ad_name, coalesce(clicks, 0) AS clicks, coalesce(clickers, 0) AS clickers, coalesce(purchases, 0) AS purchases,
       coalesce(buyers, 0) AS buyers, CAST(coalesce(revenue, 0) AS BIGINT) AS revenue
FROM ads LEFT JOIN clicked USING (ad_id) LEFT JOIN sold USING (ad_id)
