-- First snapshot day of each held token: earliest supply day, else the registry start.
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
tok AS (SELECT DISTINCT lower(trim(product_address)) AS address FROM accounts),
fs AS (SELECT address, min(target_date) AS supply_day FROM supply GROUP BY ALL),
reg AS (SELECT lower(trim(account_address)) AS address, min(try_strptime(trim(min_date), '%d/%m/%Y')::DATE) AS reg_day
        FROM accounts GROUP BY ALL)
SELECT t.address AS product_address, coalesce(fs.supply_day, reg.reg_day) AS first_date, fs.supply_day IS NOT NULL AS from_supply
FROM tok t LEFT JOIN fs USING (address) LEFT JOIN reg USING (address)
