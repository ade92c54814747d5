-- Hourly calendar to 2022-07-19 00:00 with start and end keys (yyyyMMddHH, end inclusive) and flags of
-- 1h..12h (from midnight), day, Monday week and month buckets; end flags also set at the latest landed bar.
WITH parsed AS (
  SELECT request_id, fetched_at, ticker, interval, network, data_src,
         CASE WHEN json_valid(body) THEN json_transform(body, '[["VARCHAR"]]') END AS bars
  FROM cex_responses
), bars AS (
  SELECT request_id, fetched_at, ticker, interval, network, data_src, unnest(bars) AS b
  FROM parsed WHERE bars IS NOT NULL
), typed AS (
  SELECT request_id, fetched_at, ticker,
         make_timestamp(try_cast(b[1] AS BIGINT) * 1000) AS open_time,
         make_timestamp(try_cast(b[7] AS BIGINT) * 1000) AS close_time,
         try_cast(b[2] AS DOUBLE) AS o, try_cast(b[3] AS DOUBLE) AS h, try_cast(b[4] AS DOUBLE) AS l,
         try_cast(b[5] AS DOUBLE) AS c, try_cast(b[6] AS DOUBLE) AS v, try_cast(b[8] AS DOUBLE) AS qav,
         CAST(try_cast(b[9] AS DOUBLE) AS BIGINT) AS num_trades,
         try_cast(b[10] AS DOUBLE) AS taker_base_vol, try_cast(b[11] AS DOUBLE) AS taker_quote_vol,
         try_cast(b[12] AS DOUBLE) AS ignore, interval, network, data_src
  FROM bars WHERE len(b) = 12
),
latest AS (
  SELECT max(open_time) AS m FROM (
    SELECT * FROM typed WHERE open_time IS NOT NULL
  )
), hours AS (
  SELECT t FROM range(TIMESTAMP '2017-01-01 00:00:00', TIMESTAMP '2022-07-19 00:00:01', INTERVAL 1 HOUR) r(t)
), cal AS (SELECT t, CAST(t AS DATE) AS d FROM hours)
SELECT t AS dim_date_time_id, CAST(hour(t) * 100 AS INTEGER) AS dim_time_id,
       CAST(strftime(d, '%Y%m%d') AS INTEGER) AS dim_date_int, CAST(strftime(t, '%Y%m%d%H') AS INTEGER) AS dim_date_time_int,
       CAST(dayofweek(d) + 1 AS INTEGER) AS day_in_week, CAST(year(d) AS INTEGER) AS year,
       CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day, dayname(d) AS day_name,
       monthname(d) AS month_name, dayofweek(d) IN (0, 6) AS is_weekend,
       CAST(strftime(t, '%Y%m%d%H') AS INTEGER) AS start_1h, CAST(strftime(t, '%Y%m%d%H') AS INTEGER) AS end_1h,
       CAST(strftime(time_bucket(INTERVAL 2 HOUR, t), '%Y%m%d%H') AS INTEGER) AS start_2h, CAST(strftime(time_bucket(INTERVAL 2 HOUR, t) + INTERVAL 1 HOUR, '%Y%m%d%H') AS INTEGER) AS end_2h,
       CAST(strftime(time_bucket(INTERVAL 4 HOUR, t), '%Y%m%d%H') AS INTEGER) AS start_4h, CAST(strftime(time_bucket(INTERVAL 4 HOUR, t) + INTERVAL 3 HOUR, '%Y%m%d%H') AS INTEGER) AS end_4h,
       CAST(strftime(time_bucket(INTERVAL 6 HOUR, t), '%Y%m%d%H') AS INTEGER) AS start_6h, CAST(strftime(time_bucket(INTERVAL 6 HOUR, t) + INTERVAL 5 HOUR, '%Y%m%d%H') AS INTEGER) AS end_6h,
       CAST(strftime(time_bucket(INTERVAL 12 HOUR, t), '%Y%m%d%H') AS INTEGER) AS start_12h, CAST(strftime(time_bucket(INTERVAL 12 HOUR, t) + INTERVAL 11 HOUR, '%Y%m%d%H') AS INTEGER) AS end_12h,
       CAST(strftime(date_trunc('day', t), '%Y%m%d%H') AS INTEGER) AS start_1d, CAST(strftime(date_trunc('day', t) + INTERVAL 23 HOUR, '%Y%m%d%H') AS INTEGER) AS end_1d,
       CAST(strftime(date_trunc('week', t), '%Y%m%d%H') AS INTEGER) AS start_1w, CAST(strftime(date_trunc('week', t) + INTERVAL 167 HOUR, '%Y%m%d%H') AS INTEGER) AS end_1w,
       CAST(strftime(date_trunc('month', t), '%Y%m%d%H') AS INTEGER) AS start_1M, CAST(strftime(date_trunc('month', t) + INTERVAL 1 MONTH - INTERVAL 1 HOUR, '%Y%m%d%H') AS INTEGER) AS end_1M,
       t = t AS bit_start_1h, (t = t OR t = (SELECT m FROM latest)) AS bit_end_1h,
       t = time_bucket(INTERVAL 2 HOUR, t) AS bit_start_2h, (t = time_bucket(INTERVAL 2 HOUR, t) + INTERVAL 1 HOUR OR t = (SELECT m FROM latest)) AS bit_end_2h,
       t = time_bucket(INTERVAL 4 HOUR, t) AS bit_start_4h, (t = time_bucket(INTERVAL 4 HOUR, t) + INTERVAL 3 HOUR OR t = (SELECT m FROM latest)) AS bit_end_4h,
       t = time_bucket(INTERVAL 6 HOUR, t) AS bit_start_6h, (t = time_bucket(INTERVAL 6 HOUR, t) + INTERVAL 5 HOUR OR t = (SELECT m FROM latest)) AS bit_end_6h,
       t = time_bucket(INTERVAL 12 HOUR, t) AS bit_start_12h, (t = time_bucket(INTERVAL 12 HOUR, t) + INTERVAL 11 HOUR OR t = (SELECT m FROM latest)) AS bit_end_12h,
       t = date_trunc('day', t) AS bit_start_1d, (t = date_trunc('day', t) + INTERVAL 23 HOUR OR t = (SELECT m FROM latest)) AS bit_end_1d,
       t = date_trunc('week', t) AS bit_start_1w, (t = date_trunc('week', t) + INTERVAL 167 HOUR OR t = (SELECT m FROM latest)) AS bit_end_1w,
       t = date_trunc('month', t) AS bit_start_1M, (t = date_trunc('month', t) + INTERVAL 1 MONTH - INTERVAL 1 HOUR OR t = (SELECT m FROM latest)) AS bit_end_1M
FROM cal
