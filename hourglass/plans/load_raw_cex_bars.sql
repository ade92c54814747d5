-- Exchange bars from landed bodies: one row per (ticker, open_time), latest fetch winning.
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
)
SELECT ticker, open_time, close_time, o, h, l, c, v, qav, num_trades, taker_base_vol, taker_quote_vol,
       ignore, CAST(open_time AS DATE) AS open_date, interval, network, data_src
FROM typed WHERE open_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, open_time ORDER BY fetched_at DESC, request_id DESC) = 1
