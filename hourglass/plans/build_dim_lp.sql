-- Farmed-pool dimension: LP products whose pool asset and masterchef are both known, with the pool index.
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
chefs AS (
  SELECT DISTINCT lower(trim(masterchef_address)) AS masterchef_address, platform, category, network FROM masterchefs
), dim_masterchef AS (
  SELECT row_number() OVER (ORDER BY masterchef_address NULLS FIRST, platform NULLS FIRST, category NULLS FIRST,
                                     network NULLS FIRST) AS dim_masterchef_id, *
  FROM chefs
),
pools AS (
  SELECT lower(trim(p.address)) AS address, lower(trim(p.masterchef_address)) AS masterchef_address, p.pid, p.network
  FROM products p WHERE p.product_type = 'LP'
), keyed AS (
  SELECT (SELECT min(a.dim_asset_id) FROM dim_asset a
          WHERE a.onchain_address = pools.address AND a.onchain_network = pools.network) AS lp_dim_asset_id,
         m.dim_masterchef_id, pools.pid, pools.network
  FROM pools JOIN dim_masterchef m ON m.masterchef_address = pools.masterchef_address AND m.network = pools.network
), one AS (
  SELECT * FROM keyed WHERE lp_dim_asset_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lp_dim_asset_id, dim_masterchef_id
                             ORDER BY pid NULLS FIRST, network NULLS FIRST) = 1
)
SELECT row_number() OVER (ORDER BY lp_dim_asset_id, dim_masterchef_id) AS dim_lp_id,
       lp_dim_asset_id, dim_masterchef_id, pid, network
FROM one
