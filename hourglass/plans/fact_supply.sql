-- Hourly supply keyed by each on-chain asset with the token's address.
WITH c_log AS (
  SELECT blockchain, lower(trim(contract)) AS contract, method, lower(trim(arg)) AS arg,
         target_time AT TIME ZONE 'UTC' AS target_time, call_id, block, result_hex
  FROM call_log
), picked AS (
  SELECT * FROM c_log
  QUALIFY row_number() OVER (PARTITION BY blockchain, contract, method, arg, target_time
                             ORDER BY (result_hex IS NOT NULL) DESC, call_id DESC) = 1
), words AS (
  SELECT *, CASE WHEN result_hex IS NOT NULL AND lower(trim(result_hex)) <> '0x'
                 THEN substr(result_hex, 3 + 64 * (CASE WHEN method = '0x1526fe27' THEN 2 ELSE 1 END - 1), 64) END AS d
  FROM picked
), readings AS (
  SELECT blockchain, contract, method, arg, block, target_time, result_hex,
       CASE WHEN length(d) = 64 THEN
         (((((((CAST(('0x' || substr(d, 1, 8))::UBIGINT AS DOUBLE)) * 4294967296.0
           + CAST(('0x' || substr(d, 9, 8))::UBIGINT AS DOUBLE)) * 4294967296.0
           + CAST(('0x' || substr(d, 17, 8))::UBIGINT AS DOUBLE)) * 4294967296.0
           + CAST(('0x' || substr(d, 25, 8))::UBIGINT AS DOUBLE)) * 4294967296.0
           + CAST(('0x' || substr(d, 33, 8))::UBIGINT AS DOUBLE)) * 4294967296.0
           + CAST(('0x' || substr(d, 41, 8))::UBIGINT AS DOUBLE)) * 4294967296.0
           + CAST(('0x' || substr(d, 49, 8))::UBIGINT AS DOUBLE)) * 4294967296.0
           + CAST(('0x' || substr(d, 57, 8))::UBIGINT AS DOUBLE)
       END AS raw_value
  FROM words
), decimals AS (
  SELECT blockchain, contract, arg_max(raw_value, block) AS decimals FROM readings
  WHERE method = '0x313ce567' AND raw_value IS NOT NULL GROUP BY ALL
),
tokens AS (
  SELECT lower(trim(address)) AS contract, min(product_name) AS name FROM products
  WHERE product_type IN ('HRC20', 'LP') GROUP BY ALL
), supply AS (
  SELECT r.blockchain, r.contract AS address, r.target_time, CAST(r.target_time AS DATE) AS target_date, r.block,
         r.raw_value / pow(10.0, coalesce(d.decimals, 18.0)) AS supply, t.name
  FROM readings r JOIN tokens t USING (contract) LEFT JOIN decimals d USING (blockchain, contract)
  WHERE r.method = '0x18160ddd' AND r.raw_value IS NOT NULL
),
assets_t AS (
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
)
SELECT s.blockchain, a.dim_asset_id, s.target_time, s.block, s.supply, s.target_date AS date
FROM supply s JOIN dim_asset a ON a.onchain_address = s.address AND a.asset_type_l1 = 'On-chain'
