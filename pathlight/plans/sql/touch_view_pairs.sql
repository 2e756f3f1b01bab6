-- uses: pv_fields, touches
WITH t AS (SELECT dt, user_id, host, count(*) AS touches FROM touches GROUP BY ALL),
v AS (SELECT dt, user_id, host, count(*) AS views FROM lviews GROUP BY ALL),
p AS (
    SELECT t.dt, t.user_id, t.host, count(*) AS pairs
    FROM touches t JOIN lviews v ON v.dt = t.dt AND v.user_id = t.user_id AND v.host = t.host
     AND t.touch_ts <= v.view_ts
    GROUP BY ALL
)
SELECT t.dt, t.user_id, t.host, t.touches, coalesce(v.views, 0) AS views, coalesce(p.pairs, 0) AS pairs
FROM t LEFT JOIN v USING (dt, user_id, host) LEFT JOIN p USING (dt, user_id, host)
