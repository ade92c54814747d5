-- Balance-reading requests: balanceOf per tracked holding and hour at the hour's block; lending
-- borrow accounts ask totalBorrows of the market instead.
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
),
clock AS (
  SELECT blockchain, target_time, CAST(target_time AS DATE) AS target_date,
         CASE WHEN use_prev THEN p_bmin ELSE n_bmin END AS attempt_block
  FROM j
), hold AS (
  SELECT DISTINCT lower(trim(account_address)) AS account_address, account_type,
         lower(trim(product_address)) AS product_address,
         lower(trim(regexp_replace(network, '(?i)\s+network\s*$', ''))) AS blockchain,
         CAST(try_strptime(trim(min_date), '%d/%m/%Y') AS DATE) AS min_day,
         coalesce(CAST(try_strptime(trim(max_date), '%d/%m/%Y') AS DATE), DATE '9999-12-31') AS max_day
  FROM accounts
  WHERE account_type IN ('LP', 'Treasury', 'Masterchef', 'MM Supply', 'MM Borrow')
)
SELECT DISTINCT h.account_address, h.account_type,
       CASE WHEN h.account_type = 'MM Borrow' THEN h.account_address ELSE h.product_address END AS contract,
       CASE WHEN h.account_type = 'MM Borrow' THEN '0x47bd3718' ELSE '0x70a08231' END AS method,
       CASE WHEN h.account_type = 'MM Borrow' THEN '0x47bd3718'
            ELSE '0x70a08231' || lpad(regexp_replace(h.account_address, '^0x', ''), 64, '0') END AS data,
       c.target_time, c.attempt_block AS block
FROM hold h JOIN clock c ON c.blockchain = h.blockchain AND c.target_date BETWEEN h.min_day AND h.max_day
