-- Exchange bars keyed by asset and interval, labelled USD-quoted.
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
)
SELECT * FROM cex_facts
