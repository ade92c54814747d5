-- The seven ranked bar intervals; ids equal rank on a first load.
WITH dim_interval AS (
  SELECT * FROM (VALUES (1, '1 Hour', '1h', 1), (2, '2 Hour', '2h', 2), (3, '4 Hour', '4h', 3),
                        (4, '6 Hour', '6h', 4), (5, '1 Day', '1d', 5), (6, '1 Week', '1w', 6),
                        (7, '1 Month', '1M', 7)) t(dim_interval_id, interval_name, interval_shortname, rank)
)
SELECT dim_interval_id::BIGINT AS dim_interval_id, interval_name, interval_shortname, rank::INTEGER AS rank FROM dim_interval
