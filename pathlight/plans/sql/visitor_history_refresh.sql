WITH seen AS (SELECT user_id, max(dt) AS d FROM page_views WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT coalesce(h.user_id, s.user_id) AS user_id,
       CASE WHEN h.last_visit IS NULL THEN s.d WHEN s.d IS NULL THEN h.last_visit
            ELSE greatest(h.last_visit, s.d) END AS last_visit
FROM visitor_history h FULL OUTER JOIN seen s USING (user_id)
