-- 14-day fetch windows per ticker from its feed start to the as-of hour 2022-04-10 23:00.
WITH t AS (
  SELECT id, ticker_name, ticker_src_cat,
         CASE ticker_src_cat WHEN 'cex' THEN TIMESTAMP '2017-09-01 00:00:00'
                             WHEN 'dex' THEN TIMESTAMP '2021-07-01 00:00:00' END AS s
  FROM tickers
), w AS (
  SELECT id, ticker_name, ticker_src_cat,
         unnest(generate_series(s, TIMESTAMP '2022-04-10 23:00:00', INTERVAL 14 DAY)) AS window_start
  FROM t WHERE s IS NOT NULL AND s <= TIMESTAMP '2022-04-10 23:00:00'
)
SELECT id, ticker_name, ticker_src_cat, window_start,
       least(TIMESTAMP '2022-04-10 23:00:00', window_start + INTERVAL 14 DAY - INTERVAL 1 HOUR) AS window_end,
       epoch_ms(window_start) AS start_ms,
       epoch_ms(least(TIMESTAMP '2022-04-10 23:00:00', window_start + INTERVAL 14 DAY - INTERVAL 1 HOUR)) AS end_ms,
       CAST((epoch(least(TIMESTAMP '2022-04-10 23:00:00', window_start + INTERVAL 14 DAY - INTERVAL 1 HOUR))
             - epoch(window_start)) / 3600 + 1 AS BIGINT) AS cb
FROM w
