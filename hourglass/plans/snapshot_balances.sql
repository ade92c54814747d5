-- Hourly balance per tracked account and token: ordinary holdings (kept when positive),
-- lending supply (cash + borrows) and borrow (-borrows), all scaled by the token's decimals.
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
)
SELECT r.account_address, r.account_type, r.product_address, r.target_time, CAST(r.target_time AS DATE) AS target_date,
       r.block, r.amount, n.platform, n.account_name
FROM all_rows r JOIN names n USING (account_address, account_type, product_address)
