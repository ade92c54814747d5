-- Who holds each token each hour: tracked holdings plus the network's 'Other' remainder,
-- supply minus every tracked amount (borrows negative), so a token-hour's amounts sum to its supply.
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
),
acc_d AS (
  SELECT DISTINCT platform, account_name, account_type, lower(trim(account_address)) AS account_address, product_name,
         lower(trim(product_address)) AS product_address, network
  FROM accounts
), members AS (
  SELECT account_address, network, account_type, platform, account_name FROM acc_d
  QUALIFY row_number() OVER (PARTITION BY account_address, network, account_type
                             ORDER BY product_address NULLS FIRST, platform NULLS FIRST, account_name NULLS FIRST) = 1
), own AS (
  SELECT onchain_address AS account_address, onchain_network AS network, min(dim_asset_id) AS account_dim_asset_id
  FROM dim_asset GROUP BY ALL
), with_other AS (
  SELECT m.*, o.account_dim_asset_id FROM members m LEFT JOIN own o USING (account_address, network)
  UNION ALL
  SELECT DISTINCT CAST(NULL AS VARCHAR), network, 'Other', 'Other', 'Other', CAST(NULL AS BIGINT) FROM acc_d
), dim_account AS (
  SELECT row_number() OVER (ORDER BY network NULLS FIRST, account_type NULLS FIRST, account_address NULLS FIRST)
           AS dim_account_id,
         account_address, network, account_type, platform, account_name, account_dim_asset_id
  FROM with_other
),
acc AS (
  SELECT DISTINCT platform, account_name, account_type, lower(trim(account_address)) AS account_address, product_name,
         lower(trim(product_address)) AS product_address, seq, network,
         CAST(try_strptime(trim(min_date), '%d/%m/%Y') AS DATE) AS min_day,
         coalesce(CAST(try_strptime(trim(max_date), '%d/%m/%Y') AS DATE), DATE '9999-12-31') AS max_day
  FROM accounts
), names AS (
  SELECT account_address, account_type, product_address, platform, account_name FROM acc
  QUALIFY row_number() OVER (PARTITION BY account_address, account_type, product_address
                             ORDER BY platform NULLS FIRST, account_name NULLS FIRST) = 1
),
bal AS (SELECT * FROM readings WHERE method = '0x70a08231'),
borrows AS (SELECT * FROM readings WHERE method = '0x47bd3718' AND arg IS NULL),
ordinary AS (
  SELECT a.account_address, a.account_type, a.product_address, r.target_time, r.block,
         r.raw_value / pow(10.0, coalesce(d.decimals, 18.0)) AS amount
  FROM acc a
  JOIN bal r ON r.contract = a.product_address AND r.arg = a.account_address
  LEFT JOIN decimals d ON d.contract = a.product_address
  WHERE a.account_type IN ('LP', 'Treasury', 'Masterchef')
    AND CAST(r.target_time AS DATE) BETWEEN a.min_day AND a.max_day
), lend_borrow AS (
  SELECT a.account_address, a.account_type, a.product_address, b.target_time, b.block,
         -(b.raw_value / pow(10.0, coalesce(d.decimals, 18.0))) AS amount
  FROM acc a
  JOIN borrows b ON b.contract = a.account_address
  LEFT JOIN decimals d ON d.contract = a.product_address
  WHERE a.account_type = 'MM Borrow' AND CAST(b.target_time AS DATE) BETWEEN a.min_day AND a.max_day
), lend_supply AS (
  SELECT a.account_address, a.account_type, a.product_address, c.target_time, c.block,
         (c.raw_value + b.raw_value) / pow(10.0, coalesce(d.decimals, 18.0)) AS amount
  FROM acc a
  JOIN bal c ON c.contract = a.product_address AND c.arg = a.account_address
  JOIN borrows b ON b.contract = a.account_address AND b.target_time = c.target_time
  LEFT JOIN decimals d ON d.contract = a.product_address
  WHERE a.account_type = 'MM Supply' AND CAST(c.target_time AS DATE) BETWEEN a.min_day AND a.max_day
), all_rows AS (
  SELECT DISTINCT * FROM ordinary WHERE amount > 0
  UNION ALL SELECT DISTINCT * FROM lend_borrow WHERE amount IS NOT NULL
  UNION ALL SELECT DISTINCT * FROM lend_supply WHERE amount IS NOT NULL
),
sbal AS (
  SELECT DISTINCT r.account_address, r.account_type, r.product_address, r.target_time, r.block, r.amount, a.network
  FROM all_rows r JOIN acc a USING (account_address, account_type, product_address)
), sup AS (
  SELECT f.dim_asset_id, f.target_time, f.block, f.supply, a.onchain_address AS product_address,
         a.onchain_network AS network
  FROM (SELECT s.blockchain, a.dim_asset_id, s.target_time, s.block, s.supply
        FROM supply s JOIN dim_asset a ON a.onchain_address = s.address AND a.asset_type_l1 = 'On-chain') f
  JOIN dim_asset a ON a.dim_asset_id = f.dim_asset_id
  WHERE a.asset_type_l2 NOT IN ('LP', 'CEX ticker')
), tracked AS (
  SELECT s.dim_asset_id, d.dim_account_id, s.target_time, b.block, b.amount
  FROM sup s
  JOIN sbal b ON b.product_address = s.product_address AND b.network = s.network AND b.target_time = s.target_time
  JOIN dim_account d ON d.account_address = b.account_address AND d.network = b.network
                    AND d.account_type = b.account_type
), other AS (
  SELECT s.dim_asset_id, d.dim_account_id, s.target_time, s.block,
         s.supply - coalesce((SELECT sum(t.amount) FROM tracked t
                              WHERE t.dim_asset_id = s.dim_asset_id AND t.target_time = s.target_time), 0) AS amount
  FROM sup s JOIN dim_account d ON d.network = s.network AND d.account_type = 'Other'
)
SELECT dim_asset_id, dim_account_id, target_time, block, amount, CAST(target_time AS DATE) AS date
FROM (SELECT * FROM tracked UNION ALL SELECT * FROM other)
