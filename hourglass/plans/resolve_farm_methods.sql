-- Per farmed pool, its masterchef and the selector of each of the four farm roles.
WITH lp AS (
  SELECT lower(trim(address)) AS address, lower(trim(masterchef_address)) AS masterchef_address, network, pid
  FROM products WHERE product_type = 'LP' AND masterchef_address IS NOT NULL
), roles AS (
  SELECT lower(trim(masterchef_address)) AS masterchef_address, network,
         max(fn_abi) FILTER (WHERE fn_desc = 'Pool Info') AS pool_info,
         max(fn_abi) FILTER (WHERE fn_desc = 'Total Farming Allocation') AS total_alloc,
         max(fn_abi) FILTER (WHERE fn_desc = 'Total Emission Volume') AS emission,
         max(fn_abi) FILTER (WHERE fn_desc = 'Emission Multiplier') AS multiplier
  FROM farm_functions GROUP BY ALL
)
SELECT lp.address, lp.masterchef_address, min(lp.pid) AS pid, min(pool_info) AS pool_info,
       min(total_alloc) AS total_alloc, min(emission) AS emission, min(multiplier) AS multiplier
FROM lp JOIN roles USING (masterchef_address, network) GROUP BY lp.address, lp.masterchef_address
