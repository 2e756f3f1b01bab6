-- uses: feeds
WITH e AS (SELECT user_id, count(*) AS listed FROM excluded_users WHERE user_id IS NOT NULL GROUP BY user_id),
r AS (SELECT user_id, count(*) AS n FROM feeds GROUP BY user_id),
l AS (SELECT DISTINCT lower(regexp_replace(user_id, '^\s+|\s+$', '', 'g')) AS k FROM feeds)
SELECT e.user_id, r.n IS NOT NULL AS exact,
       lower(regexp_replace(e.user_id, '^\s+|\s+$', '', 'g')) IN (SELECT k FROM l) AS loose,
       coalesce(r.n, 0) AS feed_rows, listed
FROM e LEFT JOIN r USING (user_id)
