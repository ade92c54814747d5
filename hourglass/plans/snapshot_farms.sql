-- Hourly farm readings per pool: allocation points (poolInfo word 2), the farm's total points and its
-- emission per block, scaled by the epoch multiplier where the farm has one; pools past their end day left out.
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
)
SELECT DISTINCT address, masterchef_address, target_time, CAST(target_time AS DATE) AS target_date, block,
       alloc_points, total_alloc_points, emission_value AS emission
FROM joined
WHERE alloc_points IS NOT NULL AND total_alloc_points IS NOT NULL AND emission_value IS NOT NULL
  AND (lp_end_day IS NULL OR CAST(target_time AS DATE) <= lp_end_day)
