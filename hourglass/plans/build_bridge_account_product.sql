-- Account -> held asset pairs; each network's 'Other' account holds every on-chain asset there.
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
acc AS (
  SELECT DISTINCT platform, account_name, account_type, lower(trim(account_address)) AS account_address, product_name,
         lower(trim(product_address)) AS product_address, network
  FROM accounts
), members AS (
  SELECT account_address, network, account_type, platform, account_name FROM acc
  QUALIFY row_number() OVER (PARTITION BY account_address, network, account_type
                             ORDER BY product_address NULLS FIRST, platform NULLS FIRST, account_name NULLS FIRST) = 1
), own AS (
  SELECT onchain_address AS account_address, onchain_network AS network, min(dim_asset_id) AS account_dim_asset_id
  FROM dim_asset GROUP BY ALL
), with_other AS (
  SELECT m.*, o.account_dim_asset_id FROM members m LEFT JOIN own o USING (account_address, network)
  UNION ALL
  SELECT DISTINCT CAST(NULL AS VARCHAR), network, 'Other', 'Other', 'Other', CAST(NULL AS BIGINT) FROM acc
), dim_account AS (
  SELECT row_number() OVER (ORDER BY network NULLS FIRST, account_type NULLS FIRST, account_address NULLS FIRST)
           AS dim_account_id,
         account_address, network, account_type, platform, account_name, account_dim_asset_id
  FROM with_other
),
registered AS (
  SELECT d.dim_account_id, a.dim_asset_id AS product_dim_asset_id, c.network
  FROM acc c
  JOIN dim_account d ON d.account_address = c.account_address AND d.network = c.network
                    AND d.account_type = c.account_type
  JOIN dim_asset a ON a.onchain_address = c.product_address AND a.onchain_network = c.network
), other AS (
  SELECT d.dim_account_id, a.dim_asset_id AS product_dim_asset_id, d.network
  FROM dim_account d JOIN dim_asset a ON a.onchain_network = d.network AND a.asset_type_l1 = 'On-chain'
  WHERE d.account_type = 'Other'
)
SELECT DISTINCT * FROM (SELECT * FROM registered UNION ALL SELECT * FROM other)
