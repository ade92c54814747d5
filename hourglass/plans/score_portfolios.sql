-- Expected return, risk and ratio of each candidate portfolio.
WITH r AS (SELECT DISTINCT universe_id, date, asset, rtn FROM asset_returns),
ua AS (SELECT DISTINCT universe_id, asset FROM r),
ud AS (SELECT universe_id, date, avg(rtn) AS day_mean FROM r WHERE rtn IS NOT NULL GROUP BY ALL),
imputed AS (
  SELECT ud.universe_id, ud.date, ua.asset, coalesce(r.rtn, ud.day_mean) AS rtn, r.rtn IS NULL AS imputed
  FROM ud JOIN ua USING (universe_id) LEFT JOIN r ON r.universe_id = ud.universe_id AND r.date = ud.date AND r.asset = ua.asset
),
moments AS (
  SELECT universe_id, asset, count(*) AS n, avg(rtn) AS mean, stddev_samp(rtn) AS sd,
         avg(rtn) / nullif(stddev_samp(rtn), 0) AS sr
  FROM imputed GROUP BY ALL
), cov AS (
  SELECT a.universe_id, a.asset AS asset_i, b.asset AS asset_j, covar_samp(a.rtn, b.rtn) AS cov
  FROM imputed a JOIN imputed b ON a.universe_id = b.universe_id AND a.date = b.date GROUP BY ALL
),
s AS (SELECT DISTINCT universe_id, combo_id, slot, asset FROM portfolio_slots),
n AS (SELECT universe_id, combo_id, count(*) AS n_slots FROM s GROUP BY ALL),
k AS (SELECT universe_id, combo_id, asset, count(*) AS k FROM s GROUP BY ALL),
uassets AS (SELECT DISTINCT universe_id, asset FROM asset_returns),
members AS (
  SELECT n.universe_id, n.combo_id, u.asset FROM n JOIN uassets u USING (universe_id)
  UNION SELECT universe_id, combo_id, asset FROM k
), weights AS (
  SELECT m.universe_id, m.combo_id, m.asset, CAST(coalesce(k.k, 0) AS DOUBLE) / n.n_slots AS weight
  FROM members m JOIN n USING (universe_id, combo_id) LEFT JOIN k USING (universe_id, combo_id, asset)
),
held AS (SELECT * FROM weights WHERE weight > 0),
ret AS (
  SELECT h.universe_id, h.combo_id, CASE WHEN count(*) = count(m.mean) THEN sum(h.weight * m.mean) END AS avg_rtn
  FROM held h LEFT JOIN moments m USING (universe_id, asset) GROUP BY ALL
), var AS (
  SELECT a.universe_id, a.combo_id,
         CASE WHEN count(*) = count(c.cov) THEN sqrt(greatest(sum(a.weight * b.weight * c.cov), 0)) END AS sd_rtn
  FROM held a JOIN held b ON a.universe_id = b.universe_id AND a.combo_id = b.combo_id
  LEFT JOIN cov c ON c.universe_id = a.universe_id AND c.asset_i = a.asset AND c.asset_j = b.asset
  GROUP BY ALL
)
SELECT ret.universe_id, ret.combo_id, avg_rtn, sd_rtn, avg_rtn / nullif(sd_rtn, 0) AS sr
FROM ret JOIN var USING (universe_id, combo_id)
