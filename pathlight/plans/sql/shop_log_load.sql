WITH x AS (SELECT 1)
SELECT CAST(try_strptime(dt, '%Y%m%d') AS DATE) AS day, user_id, category_1, category_2, category_3,
       log_name AS placement
FROM shop_logs
