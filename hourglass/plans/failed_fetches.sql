-- Requests that delivered no usable bars. 'error': a missing or unparsable body, or an exchange array
-- without a single 12-field bar; 'empty': an empty exchange array, or pool bars null, empty or all before the window.
WITH c AS (
  SELECT 'cex' AS source, request_id, ticker AS entity, window_start, window_end, error, attempts,
         CASE WHEN body IS NULL OR NOT json_valid(body) THEN NULL
              ELSE try_cast(json_transform(body, '[["VARCHAR"]]') AS VARCHAR[][]) END AS bars, body
  FROM cex_responses
), c2 AS (
  SELECT *, CASE WHEN bars IS NULL THEN 'error'
                 WHEN len(bars) = 0 THEN 'empty'
                 WHEN len(list_filter(bars, lambda b: len(b) = 12 AND try_cast(b[1] AS BIGINT) IS NOT NULL)) = 0
                   THEN 'error' END AS reason
  FROM c
), d AS (
  SELECT 'dex' AS source, request_id, pool_address AS entity, window_start, window_end, error, attempts,
         CASE WHEN body IS NULL OR NOT json_valid(body) THEN 'error'
              WHEN coalesce(len(list_filter(
                     json_transform(body, '{"bars": [{"timestamp": "BIGINT"}]}').bars,
                     lambda b: b.timestamp IS NOT NULL AND b.timestamp >= epoch_ms(window_start))), 0) = 0
                THEN 'empty' END AS reason
  FROM dex_responses
)
SELECT source, request_id, entity, window_start AT TIME ZONE 'UTC' AS window_start,
       window_end AT TIME ZONE 'UTC' AS window_end, reason, error, attempts
FROM (SELECT source, request_id, entity, window_start, window_end, error, attempts, reason FROM c2
      UNION ALL SELECT source, request_id, entity, window_start, window_end, error, attempts, reason FROM d)
WHERE reason IS NOT NULL
