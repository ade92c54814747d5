-- First probed block with code per contract, and the last empty probe below it.
WITH p AS (
  SELECT blockchain, lower(trim(address)) AS address, block, lower(trim(code)) <> '0x' AS has_code FROM code_probes
), f AS (SELECT blockchain, address, min(block) AS first_block FROM p WHERE has_code GROUP BY ALL)
SELECT f.blockchain, f.address, f.first_block,
       (SELECT max(p.block) FROM p WHERE p.blockchain = f.blockchain AND p.address = f.address
          AND NOT p.has_code AND p.block < f.first_block) AS last_empty_block
FROM f
