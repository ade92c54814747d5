-- The 24 hours of the day.
SELECT lpad(CAST(h AS VARCHAR), 2, '0') || '00' AS hour_bucket, CAST(h * 100 AS INTEGER) AS dim_time_id,
       lpad(CAST(h AS VARCHAR), 2, '0') || ':00' AS time_start, lpad(CAST(h AS VARCHAR), 2, '0') || ':59' AS time_end
FROM range(24) t(h)
