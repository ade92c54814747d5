-- Slot share of each asset in each candidate portfolio; zero for the universe's other assets.
WITH s AS (SELECT DISTINCT universe_id, combo_id, slot, asset FROM portfolio_slots),
n AS (SELECT universe_id, combo_id, count(*) AS n_slots FROM s GROUP BY ALL),
k AS (SELECT universe_id, combo_id, asset, count(*) AS k FROM s GROUP BY ALL),
uassets AS (SELECT DISTINCT universe_id, asset FROM asset_returns),
members AS (
  SELECT n.universe_id, n.combo_id, u.asset FROM n JOIN uassets u USING (universe_id)
  UNION SELECT universe_id, combo_id, asset FROM k
), weights AS (
  SELECT m.universe_id, m.combo_id, m.asset, CAST(coalesce(k.k, 0) AS DOUBLE) / n.n_slots AS weight
  FROM members m JOIN n USING (universe_id, combo_id) LEFT JOIN k USING (universe_id, combo_id, asset)
)
SELECT universe_id, combo_id, asset, weight FROM weights
