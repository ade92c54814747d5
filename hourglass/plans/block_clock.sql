-- Each hour from 2022-01-01 to the chain head's hour, mapped to the nearest probed block (ties low).
WITH h AS (SELECT DISTINCT blockchain, block, block_time AT TIME ZONE 'UTC' AS bt FROM block_headers),
pt AS (SELECT blockchain, bt, min(block) AS bmin, max(block) AS bmax FROM h GROUP BY blockchain, bt),
hours AS (
  SELECT blockchain, unnest(generate_series(TIMESTAMP '2022-01-01 00:00:00', date_trunc('hour', max(bt)),
                                            INTERVAL 1 HOUR)) AS target_time
  FROM h GROUP BY blockchain
), prev AS (
  SELECT hours.blockchain, hours.target_time, pt.bt AS p_t, pt.bmin AS p_bmin, pt.bmax AS p_bmax
  FROM hours ASOF LEFT JOIN pt ON hours.blockchain = pt.blockchain AND hours.target_time >= pt.bt
), nxt AS (
  SELECT hours.blockchain, hours.target_time, pt.bt AS n_t, pt.bmin AS n_bmin
  FROM hours ASOF LEFT JOIN pt ON hours.blockchain = pt.blockchain AND hours.target_time < pt.bt
), j AS (
  SELECT p.*, n.n_t, n.n_bmin,
         n.n_t IS NULL OR (p.p_t IS NOT NULL
           AND epoch(p.target_time) - epoch(p.p_t) <= epoch(n.n_t) - epoch(p.target_time)) AS use_prev
  FROM prev p JOIN nxt n USING (blockchain, target_time)
)
SELECT blockchain, target_time, CAST(target_time AS DATE) AS target_date,
       CASE WHEN use_prev THEN p_bmin ELSE n_bmin END AS attempt_block,
       CASE WHEN use_prev THEN p_t ELSE n_t END AS attempt_time,
       CAST(epoch(CASE WHEN use_prev THEN p_t ELSE n_t END) - epoch(target_time) AS BIGINT) AS diff_sec,
       (epoch(CASE WHEN use_prev THEN p_t ELSE n_t END) - epoch(target_time)) / 60.0 AS diff_min,
       CAST(epoch(n_t) - epoch(p_t) AS DOUBLE) / CAST(n_bmin - p_bmax AS DOUBLE) AS avg_block_time,
       abs(epoch(CASE WHEN use_prev THEN p_t ELSE n_t END) - epoch(target_time)) <= 6 AS within_tolerance
FROM j
