-- uses: pv_fields, pv_kept
WITH once AS (SELECT DISTINCT * EXCLUDE (prev_ts, gap_s), host || '/' || coalesce(split_part(path, '/', 2), '') AS section FROM pv_sess),
steps AS (
    SELECT dt, user_id, device, session_number, lag(section, 2) OVER w AS section_1, lag(section) OVER w AS section_2, section AS section_3
    FROM once WINDOW w AS (PARTITION BY dt, user_id, device, session_number ORDER BY event_ts, service, log_id)
),
counts AS (
    SELECT dt, section_1, section_2, section_3, count(*) AS occurrences,
           count(DISTINCT (user_id, device, session_number)) AS sessions
    FROM steps WHERE section_1 IS NOT NULL GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY dt ORDER BY occurrences DESC) AS rank FROM counts
