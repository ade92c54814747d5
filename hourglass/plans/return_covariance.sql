-- Sample covariance of every ordered asset pair per universe over the imputed grid.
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
)
SELECT universe_id, asset_i, asset_j, cov FROM cov
