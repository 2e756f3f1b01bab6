WITH x AS (SELECT 1)
SELECT depth4, count(*) AS row_count, count(DISTINCT depth3) AS depth3_values, list_sort(list(code)) AS codes,
       arg_min(code, row_pos) AS first_code
FROM taxonomy GROUP BY depth4 HAVING count(*) > 1
