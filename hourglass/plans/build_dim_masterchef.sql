-- Farm contracts with dense ids in natural-key order.
WITH m AS (SELECT DISTINCT lower(trim(masterchef_address)) AS masterchef_address, platform, category, network FROM masterchefs)
SELECT row_number() OVER (ORDER BY masterchef_address NULLS FIRST, platform NULLS FIRST, category NULLS FIRST,
       network NULLS FIRST) AS dim_masterchef_id, masterchef_address, platform, category, network FROM m
