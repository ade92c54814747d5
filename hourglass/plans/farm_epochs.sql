-- Emission epoch and multiplier in force at every snapshot block of each multiplier farm.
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
chefs AS (
  SELECT DISTINCT lower(trim(masterchef_address)) AS masterchef_address, lower(trim(regexp_replace(network, '(?i)\s+network\s*$', ''))) AS blockchain
  FROM farm_functions WHERE fn_desc = 'Emission Multiplier'
), blocks AS (SELECT DISTINCT blockchain, block FROM call_log),
mult AS (
  SELECT blockchain, contract AS masterchef_address, arg, arg_max(raw_value, block) AS multiplier FROM readings
  WHERE method = '0x2fda7735' AND raw_value IS NOT NULL GROUP BY ALL
), e AS (
  SELECT b.blockchain, c.masterchef_address, b.block,
         CAST(floor(greatest(0, b.block - 16350367) / 302400) AS BIGINT) AS epoch
  FROM blocks b JOIN chefs c USING (blockchain)
)
SELECT e.masterchef_address, e.block, e.epoch, e.epoch + 1 AS friendly_epoch, m.multiplier
FROM e LEFT JOIN mult m ON m.blockchain = e.blockchain AND m.masterchef_address = e.masterchef_address
  AND m.arg = '0x' || lower(printf('%X', e.epoch))
