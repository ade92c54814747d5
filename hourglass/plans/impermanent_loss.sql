-- Impermanent loss of each pool bar against the pool's first positive native close (fee 0).
WITH dex_parsed AS (
  SELECT request_id, fetched_at, lower(trim(pool_address)) AS pool_address, network, interval, data_src,
         window_start,
         CASE WHEN json_valid(body) THEN json_transform(body,
           '{"schemaVersion":"VARCHAR","bars":[{"timestamp":"BIGINT","open":"VARCHAR","openUsd":"VARCHAR","high":"VARCHAR","highUsd":"VARCHAR","low":"VARCHAR","lowUsd":"VARCHAR","close":"VARCHAR","closeUsd":"VARCHAR","volumeUsd":"VARCHAR"}]}')
         END AS p
  FROM dex_responses
), dex_unnested AS (
  SELECT request_id, fetched_at, pool_address, network, interval, data_src, window_start, unnest(p.bars) AS b
  FROM dex_parsed WHERE p.bars IS NOT NULL
), dex_bars AS (
  SELECT pool_address, b.timestamp AS timestamp, make_timestamp(b.timestamp * 1000) AS open_time,
         CAST(make_timestamp(b.timestamp * 1000) AS DATE) AS open_date,
         try_cast(b.open AS DOUBLE) AS open, try_cast(b.openUsd AS DOUBLE) AS open_usd,
         try_cast(b.high AS DOUBLE) AS high, try_cast(b.highUsd AS DOUBLE) AS high_usd,
         try_cast(b.low AS DOUBLE) AS low, try_cast(b.lowUsd AS DOUBLE) AS low_usd,
         try_cast(b.close AS DOUBLE) AS close, try_cast(b.closeUsd AS DOUBLE) AS close_usd,
         try_cast(b.volumeUsd AS DOUBLE) AS volume_usd, network, interval, data_src
  FROM dex_unnested
  WHERE b.timestamp IS NOT NULL AND b.timestamp >= epoch_ms(window_start)
  QUALIFY row_number() OVER (PARTITION BY pool_address, b.timestamp ORDER BY fetched_at DESC, request_id DESC) = 1
),
pos AS (SELECT pool_address, timestamp, close FROM dex_bars WHERE close > 0),
first_close AS (SELECT pool_address, arg_min(close, timestamp) AS c0 FROM pos GROUP BY ALL)
SELECT p.pool_address, p.timestamp, p.close / f.c0 AS k,
       2 * sqrt(p.close / f.c0) / (p.close / f.c0 + 1) - 1 AS il
FROM pos p JOIN first_close f USING (pool_address)
