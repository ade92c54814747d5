-- Daily calendar from 2017-01-01 to 100 days after 2022-04-10: calendar and July-June fiscal years,
-- month and Monday-week bounds (ending 23:00 of the last day), Sunday = 1, English names.
WITH days AS (
  SELECT CAST(t AS DATE) AS d FROM range(TIMESTAMP '2017-01-01', TIMESTAMP '2022-07-20', INTERVAL 1 DAY) r(t)
)
SELECT d AS dim_date_id, make_date(year(d), 1, 1) AS cy_start, make_date(year(d), 12, 31) AS cy_end,
       CASE WHEN month(d) >= 7 THEN make_date(year(d), 7, 1) ELSE make_date(year(d) - 1, 7, 1) END AS fy_start,
       CASE WHEN month(d) >= 7 THEN make_date(year(d) + 1, 6, 30) ELSE make_date(year(d), 6, 30) END AS fy_end,
       CAST(date_trunc('month', d) AS TIMESTAMP) AS start_1M,
       CAST(last_day(d) AS TIMESTAMP) + INTERVAL 23 HOUR AS end_1M,
       CAST(date_trunc('week', d) AS TIMESTAMP) AS start_1w,
       CAST(date_trunc('week', d) AS TIMESTAMP) + INTERVAL 6 DAY + INTERVAL 23 HOUR AS end_1w,
       CAST(strftime(d, '%Y%m%d') AS INTEGER) AS dim_date_int, CAST(dayofweek(d) + 1 AS INTEGER) AS day_in_week,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       dayname(d) AS day_name, monthname(d) AS month_name, dayofweek(d) IN (0, 6) AS is_weekend
FROM days
