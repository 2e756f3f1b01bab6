WITH r AS (SELECT *, row_number() OVER (PARTITION BY depth3, depth4 ORDER BY row_pos) AS rn FROM taxonomy)
SELECT depth3, depth4, code, depth1, depth2, row_pos FROM r WHERE rn = 1
