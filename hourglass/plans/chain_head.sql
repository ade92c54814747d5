-- Latest block per chain, its time, and the number of distinct blocks probed.
SELECT blockchain, max(block) AS head_block, arg_max(block_time AT TIME ZONE 'UTC', block) AS head_time,
       count(DISTINCT block) AS n_blocks
FROM block_headers GROUP BY blockchain
