-- Hourly symbol prices rolled up to 4-hour, daily, Monday-week and monthly buckets.
WITH assets_t AS (
  SELECT ticker_alias AS asset_name, lower(ticker_name) AS ticker_name, ticker_src_network, data_src,
         short_name AS asset_short_name, short_name AS asset_alias,
         CASE ticker_src_cat WHEN 'cex' THEN 'CEX' WHEN 'dex' THEN 'On-chain' END AS asset_type_l1,
         CASE ticker_src_cat WHEN 'cex' THEN 'CEX ticker' WHEN 'dex' THEN 'LP' ELSE 'Other' END AS asset_type_l2,
         ticker_alias, ticker_src_cat, asset1 AS asset_to, asset2 AS asset_from, exchange_name,
         ticker_src_network AS onchain_network, lower(ticker_name) AS onchain_address,
         1 AS is_native, 1 AS is_external_liquidity, 0 AS src, id AS sid
  FROM tickers
), assets_p AS (
  SELECT product_name, lower(trim(address)), network, 'On-chain', product_short_name, friendly_alias,
         'On-chain', product_type, product_name,
         CASE product_type WHEN 'LP' THEN 'dex' WHEN 'HRC20' THEN 'address' ELSE 'Other' END,
         CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), dex_platform, network, lower(trim(address)),
         is_native, is_external_liquidity, 1, CAST(NULL AS BIGINT)
  FROM products
  WHERE lower(trim(address)) NOT IN (SELECT onchain_address FROM assets_t WHERE onchain_address IS NOT NULL)
), assets_tp AS (SELECT * FROM assets_t UNION ALL SELECT * FROM assets_p),
assets_c AS (
  SELECT s AS asset_name, s AS ticker_name, 'Calculated', 'Calculated', s, s, 'Calculated', 'VWAP', s,
         'calculated', s, 'USD', 'Calculated', 'Calculated', 'Calculated', CAST(NULL AS INTEGER),
         CAST(NULL AS INTEGER), 2, CAST(NULL AS BIGINT)
  FROM (SELECT DISTINCT asset_short_name AS s FROM assets_tp)
), assets_all AS (SELECT * FROM assets_tp UNION ALL SELECT * FROM assets_c),
assets_one AS (
  SELECT * FROM assets_all
  QUALIFY row_number() OVER (PARTITION BY asset_name, ticker_name, ticker_src_network, data_src
    ORDER BY src, sid NULLS LAST, asset_short_name NULLS FIRST, asset_alias NULLS FIRST, asset_type_l1 NULLS FIRST,
             asset_type_l2 NULLS FIRST, ticker_alias NULLS FIRST, ticker_src_cat NULLS FIRST, asset_to NULLS FIRST,
             asset_from NULLS FIRST, exchange_name NULLS FIRST, onchain_network NULLS FIRST,
             onchain_address NULLS FIRST, is_native NULLS FIRST, is_external_liquidity NULLS FIRST) = 1
), dim_asset AS (
  SELECT row_number() OVER (ORDER BY asset_name NULLS FIRST, ticker_name NULLS FIRST,
                                     ticker_src_network NULLS FIRST, data_src NULLS FIRST) AS dim_asset_id,
         asset_name, ticker_name, ticker_src_network, data_src, asset_short_name, asset_alias, asset_type_l1,
         asset_type_l2, ticker_alias, ticker_src_cat, asset_to, asset_from, exchange_name, onchain_network,
         onchain_address, CAST(is_native AS INTEGER) AS is_native,
         CAST(is_external_liquidity AS INTEGER) AS is_external_liquidity
  FROM assets_one
),
dim_interval AS (
  SELECT * FROM (VALUES (1, '1 Hour', '1h', 1), (2, '2 Hour', '2h', 2), (3, '4 Hour', '4h', 3),
                        (4, '6 Hour', '6h', 4), (5, '1 Day', '1d', 5), (6, '1 Week', '1w', 6),
                        (7, '1 Month', '1M', 7)) t(dim_interval_id, interval_name, interval_shortname, rank)
),
cex_parsed AS (
  SELECT request_id, fetched_at, ticker, interval, network, data_src,
         CASE WHEN json_valid(body) THEN json_transform(body, '[["VARCHAR"]]') END AS bars
  FROM cex_responses
), cex_unnested AS (
  SELECT request_id, fetched_at, ticker, interval, network, data_src, unnest(bars) AS b
  FROM cex_parsed WHERE bars IS NOT NULL
), cex_bars AS (
  SELECT ticker, make_timestamp(try_cast(b[1] AS BIGINT) * 1000) AS open_time,
         try_cast(b[2] AS DOUBLE) AS o, try_cast(b[3] AS DOUBLE) AS h, try_cast(b[4] AS DOUBLE) AS l,
         try_cast(b[5] AS DOUBLE) AS c, try_cast(b[6] AS DOUBLE) AS v, try_cast(b[8] AS DOUBLE) AS qav,
         CAST(try_cast(b[9] AS DOUBLE) AS BIGINT) AS num_trades, interval, network, data_src
  FROM cex_unnested WHERE len(b) = 12 AND try_cast(b[1] AS BIGINT) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, try_cast(b[1] AS BIGINT) ORDER BY fetched_at DESC, request_id DESC) = 1
),
cex_facts AS (
  SELECT b.open_time AS datetime, CAST(b.open_time AS DATE) AS date, a.dim_asset_id, i.dim_interval_id,
         'USD' AS quote_type, b.data_src, lower(b.ticker) AS source_ticker, b.network AS source_network,
         b.o, b.h, b.l, b.c, b.v, b.qav, b.num_trades
  FROM cex_bars b
  JOIN (SELECT lower(ticker_name) AS t, lower(ticker_src_network) AS n, min(dim_asset_id) AS dim_asset_id
        FROM dim_asset GROUP BY ALL) a ON lower(b.ticker) = a.t AND lower(b.network) = a.n
  JOIN dim_interval i ON i.interval_shortname = b.interval
),
dex_parsed AS (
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
dex_quote AS (
  SELECT *, CASE WHEN open <> 0 THEN open_usd / open END AS q_o, CASE WHEN high <> 0 THEN high_usd / high END AS q_h,
         CASE WHEN low <> 0 THEN low_usd / low END AS q_l, CASE WHEN close <> 0 THEN close_usd / close END AS q_c
  FROM dex_bars
), dex_means AS (
  SELECT *,
    sum(coalesce(open_usd, 0) + coalesce(high_usd, 0) + coalesce(low_usd, 0) + coalesce(close_usd, 0))
      OVER (PARTITION BY pool_address, open_date)
    / nullif(CAST(sum((open_usd IS NOT NULL)::INT + (high_usd IS NOT NULL)::INT + (low_usd IS NOT NULL)::INT
                     + (close_usd IS NOT NULL)::INT) OVER (PARTITION BY pool_address, open_date) AS DOUBLE), 0) AS m_base,
    sum(coalesce(q_o, 0) + coalesce(q_h, 0) + coalesce(q_l, 0) + coalesce(q_c, 0))
      OVER (PARTITION BY pool_address, open_date)
    / nullif(CAST(sum((q_o IS NOT NULL)::INT + (q_h IS NOT NULL)::INT + (q_l IS NOT NULL)::INT
                     + (q_c IS NOT NULL)::INT) OVER (PARTITION BY pool_address, open_date) AS DOUBLE), 0) AS m_quote
  FROM dex_quote
), pools AS (
  SELECT DISTINCT lower(ticker_name) AS pool_address, asset1, asset2, lower(trim(regexp_replace(ticker_src_network, '(?i)\s+network\s*$', ''))) AS chain
  FROM tickers WHERE ticker_src_cat = 'dex'
), legs AS (
  SELECT m.*, p.chain, 'base' AS leg, 'name' AS kind, p.asset1 AS key, open_usd AS lo, high_usd AS lh, low_usd AS ll,
         close_usd AS lc, CASE WHEN m_base <> 0 THEN volume_usd / m_base END AS lv
  FROM dex_means m JOIN pools p USING (pool_address)
  UNION ALL
  SELECT m.*, p.chain, 'quote', 'name', p.asset2, q_o, q_h, q_l, q_c, CASE WHEN m_quote <> 0 THEN volume_usd / m_quote END
  FROM dex_means m JOIN pools p USING (pool_address)
  UNION ALL
  SELECT m.*, p.chain, 'pool', 'address', m.pool_address, NULL, NULL, NULL, NULL, NULL
  FROM dex_means m JOIN pools p USING (pool_address)
), asset_keys AS (
  SELECT DISTINCT dim_asset_id, 'name' AS kind, asset_name AS key, lower(trim(regexp_replace(onchain_network, '(?i)\s+network\s*$', ''))) AS chain FROM dim_asset
  UNION
  SELECT DISTINCT dim_asset_id, 'address', onchain_address, lower(trim(regexp_replace(onchain_network, '(?i)\s+network\s*$', ''))) FROM dim_asset
), dex_facts AS (
  SELECT DISTINCT l.open_time AS datetime, l.open_date AS date, k.dim_asset_id, i.dim_interval_id, 'USD' AS quote_type,
         l.data_src, l.pool_address AS source_ticker, l.network AS source_network,
         l.lo AS o, l.lh AS h, l.ll AS l, l.lc AS c, l.lv AS v, l.volume_usd AS qav,
         CAST(NULL AS BIGINT) AS num_trades, l.leg
  FROM legs l JOIN asset_keys k ON k.kind = l.kind AND k.key = l.key AND k.chain = l.chain
  JOIN dim_interval i ON i.interval_shortname = l.interval
),
lp_pools AS (
  SELECT DISTINCT lower(trim(account_address)) AS source_ticker FROM accounts WHERE account_type = 'LP'
), vwap_rows AS (
  SELECT f.datetime, a.asset_short_name, f.dim_interval_id, f.quote_type, f.o, f.h, f.l, f.c, f.v, f.qav, f.num_trades
  FROM cex_facts f JOIN dim_asset a USING (dim_asset_id)
  WHERE a.asset_type_l2 = 'CEX ticker' AND NOT contains(a.asset_short_name, '/')
  UNION ALL
  SELECT f.datetime, a.asset_short_name, f.dim_interval_id, f.quote_type, f.o, f.h, f.l, f.c, f.v, f.qav, f.num_trades
  FROM dex_facts f JOIN dim_asset a USING (dim_asset_id)
  WHERE f.leg IN ('base', 'quote') AND f.source_ticker IN (SELECT source_ticker FROM lp_pools)
    AND NOT contains(a.asset_short_name, '/')
), vwap_agg AS (
  SELECT datetime, asset_short_name, dim_interval_id, quote_type,
         coalesce(sum(o * qav), 0) / nullif(coalesce(sum(qav), 0), 0) AS o,
         coalesce(sum(h * qav), 0) / nullif(coalesce(sum(qav), 0), 0) AS h,
         coalesce(sum(l * qav), 0) / nullif(coalesce(sum(qav), 0), 0) AS l,
         coalesce(sum(c * qav), 0) / nullif(coalesce(sum(qav), 0), 0) AS c,
         CAST(coalesce(sum(v), 0) AS DOUBLE) AS v, CAST(coalesce(sum(qav), 0) AS DOUBLE) AS qav,
         CAST(coalesce(sum(num_trades), 0) AS BIGINT) AS num_trades
  FROM vwap_rows GROUP BY ALL
), calc AS (
  SELECT asset_name AS asset_short_name, min(dim_asset_id) AS dim_asset_id FROM dim_asset
  WHERE asset_type_l1 = 'Calculated' GROUP BY asset_name
), vwap_prices AS (
  SELECT v.datetime, CAST(v.datetime AS DATE) AS date, v.asset_short_name, c.dim_asset_id, v.dim_interval_id,
         v.quote_type, 'calculated' AS data_src, v.o, v.h, v.l, v.c, v.v, v.qav, v.num_trades
  FROM vwap_agg v JOIN calc c USING (asset_short_name)
),
tagged AS (
  SELECT asset_short_name, datetime, o, h, l, c, v, qav, num_trades, '4h' AS interval,
         make_timestamp(CAST(floor(epoch(datetime) / 14400) * 14400 AS BIGINT) * 1000000) AS bucket_start FROM vwap_prices
  UNION ALL SELECT asset_short_name, datetime, o, h, l, c, v, qav, num_trades, '1d', date_trunc('day', datetime) FROM vwap_prices
  UNION ALL SELECT asset_short_name, datetime, o, h, l, c, v, qav, num_trades, '1w', date_trunc('week', datetime) FROM vwap_prices
  UNION ALL SELECT asset_short_name, datetime, o, h, l, c, v, qav, num_trades, '1M', date_trunc('month', datetime) FROM vwap_prices
)
SELECT asset_short_name, interval, CAST(bucket_start AS TIMESTAMP) AS bucket_start,
       arg_min(o, datetime) FILTER (WHERE o IS NOT NULL) AS o, max(h) AS h, min(l) AS l,
       arg_max(c, datetime) FILTER (WHERE c IS NOT NULL) AS c, sum(v) AS v, sum(qav) AS qav,
       CAST(sum(num_trades) AS BIGINT) AS num_trades, count(*) AS n_hours
FROM tagged GROUP BY ALL
