-- Farm readings keyed by the pool's LP account; pools without one are left out.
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
lp AS (
  SELECT DISTINCT lower(trim(address)) AS address, lower(trim(masterchef_address)) AS masterchef_address, pid,
         network, CAST(try_strptime(trim(lp_end_date), '%d/%m/%Y') AS DATE) AS lp_end_day
  FROM products WHERE product_type = 'LP' AND masterchef_address IS NOT NULL AND pid IS NOT NULL
), fns AS (
  SELECT lower(trim(masterchef_address)) AS masterchef_address, network,
         max(CASE WHEN fn_desc = 'Pool Info' THEN fn_abi END) AS pool_info,
         max(CASE WHEN fn_desc = 'Total Farming Allocation' THEN fn_abi END) AS total_alloc,
         max(CASE WHEN fn_desc = 'Total Emission Volume' THEN fn_abi END) AS emission,
         max(CASE WHEN fn_desc = 'Emission Multiplier' THEN fn_abi END) AS multiplier
  FROM farm_functions GROUP BY ALL
), mult AS (
  SELECT contract, arg, arg_max(raw_value, block) AS m FROM readings
  WHERE method = '0x2fda7735' AND raw_value IS NOT NULL GROUP BY ALL
), pool AS (
  SELECT l.address, l.masterchef_address, l.lp_end_day, f.total_alloc, f.emission, f.multiplier,
         p.target_time, p.block, p.raw_value AS alloc_points
  FROM lp l JOIN fns f USING (masterchef_address, network)
  JOIN readings p ON p.contract = l.masterchef_address AND p.method = f.pool_info
                 AND p.arg = '0x' || lower(to_hex(CAST(l.pid AS BIGINT)))
), joined AS (
  SELECT p.*, t.raw_value AS total_alloc_points,
         e.raw_value / 1e18 * (CASE WHEN p.multiplier IS NULL THEN 1.0 ELSE m.m END) AS emission_value
  FROM pool p
  LEFT JOIN readings t ON t.contract = p.masterchef_address AND t.method = p.total_alloc AND t.arg IS NULL
                      AND t.target_time = p.target_time
  LEFT JOIN readings e ON e.contract = p.masterchef_address AND e.method = p.emission AND e.arg IS NULL
                      AND e.target_time = p.target_time
  LEFT JOIN mult m ON m.contract = p.masterchef_address
                  AND m.arg = '0x' || lower(to_hex(CAST(floor(greatest(0, p.block - 16350367) / 302400) AS BIGINT)))
),
farm_rows AS (
  SELECT DISTINCT j.address, j.masterchef_address, l.network, j.target_time, j.block, j.alloc_points,
         j.total_alloc_points, j.emission_value AS emission
  FROM joined j JOIN lp l USING (address, masterchef_address)
  WHERE j.alloc_points IS NOT NULL AND j.total_alloc_points IS NOT NULL AND j.emission_value IS NOT NULL
    AND (j.lp_end_day IS NULL OR CAST(j.target_time AS DATE) <= j.lp_end_day)
), assets_t AS (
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
), acc_x AS (
  SELECT DISTINCT platform, account_name, account_type, lower(trim(account_address)) AS account_address, product_name,
         lower(trim(product_address)) AS product_address, network
  FROM accounts
), members AS (
  SELECT account_address, network, account_type, platform, account_name FROM acc_x
  QUALIFY row_number() OVER (PARTITION BY account_address, network, account_type
                             ORDER BY product_address NULLS FIRST, platform NULLS FIRST, account_name NULLS FIRST) = 1
), own AS (
  SELECT onchain_address AS account_address, onchain_network AS network, min(dim_asset_id) AS account_dim_asset_id
  FROM dim_asset GROUP BY ALL
), with_other AS (
  SELECT m.*, o.account_dim_asset_id FROM members m LEFT JOIN own o USING (account_address, network)
  UNION ALL
  SELECT DISTINCT CAST(NULL AS VARCHAR), network, 'Other', 'Other', 'Other', CAST(NULL AS BIGINT) FROM acc_x
), dim_account AS (
  SELECT row_number() OVER (ORDER BY network NULLS FIRST, account_type NULLS FIRST, account_address NULLS FIRST)
           AS dim_account_id,
         account_address, network, account_type, platform, account_name, account_dim_asset_id
  FROM with_other
)
SELECT f.target_time AS datetime, CAST(f.target_time AS DATE) AS date, f.block AS attempt_block, d.dim_account_id,
       f.alloc_points, f.total_alloc_points, f.emission
FROM farm_rows f JOIN dim_account d ON d.account_address = f.address AND d.network = f.network AND d.account_type = 'LP'
