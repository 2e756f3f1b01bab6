first_codes AS (
    SELECT depth4, code FROM (
        SELECT *, row_number() OVER (PARTITION BY depth3, depth4 ORDER BY row_pos) AS rn FROM taxonomy
    ) WHERE rn = 1
),
scored AS (
    SELECT f.*, 100.0::DOUBLE * value / max(value) OVER (PARTITION BY category, signal_type) AS score
    FROM features f WHERE value > 0
),
scores AS (
    SELECT s.user_id, c.code, score,
        CASE WHEN score >= 0 AND score < 20 THEN 5 WHEN score >= 20 AND score < 40 THEN 4
             WHEN score >= 40 AND score < 60 THEN 3 WHEN score >= 60 AND score < 80 THEN 2 ELSE 1 END AS grade,
        signal_type, value, DATE '2031-05-22' AS dt
    FROM scored s JOIN first_codes c ON c.depth4 = s.category
    WHERE s.user_id NOT IN (SELECT user_id FROM excluded_users WHERE user_id IS NOT NULL)
)
