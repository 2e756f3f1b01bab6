-- uses: pv_fields
WITH l AS (
    SELECT DISTINCT log_id, dt, stamp_ts, received_at FROM pv_fields
    WHERE stamp_ts IS NOT NULL AND CAST(stamp_ts AS DATE) <> dt
)
SELECT log_id, dt, stamp_ts, CAST(dt - CAST(stamp_ts AS DATE) AS INTEGER) AS days_late, received_at,
       CAST(trunc((epoch_us(received_at) - epoch_us(stamp_ts)) / 1000000.0) AS BIGINT) AS delay_s
FROM l
