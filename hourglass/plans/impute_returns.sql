-- Complete date x asset return grid per universe; gaps take that date's cross-asset mean.
WITH r AS (SELECT DISTINCT universe_id, date, asset, rtn FROM asset_returns),
ua AS (SELECT DISTINCT universe_id, asset FROM r),
ud AS (SELECT universe_id, date, avg(rtn) AS day_mean FROM r WHERE rtn IS NOT NULL GROUP BY ALL),
imputed AS (
  SELECT ud.universe_id, ud.date, ua.asset, coalesce(r.rtn, ud.day_mean) AS rtn, r.rtn IS NULL AS imputed
  FROM ud JOIN ua USING (universe_id) LEFT JOIN r ON r.universe_id = ud.universe_id AND r.date = ud.date AND r.asset = ua.asset
)
SELECT universe_id, date, asset, rtn, imputed FROM imputed
