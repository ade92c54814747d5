-- Latest landed bar time and bar count per exchange ticker.
WITH parsed AS (
  SELECT request_id, fetched_at, ticker,
         CASE WHEN json_valid(body) THEN json_transform(body, '[["VARCHAR"]]') END AS bars
  FROM cex_responses
), bars AS (
  SELECT request_id, fetched_at, ticker, unnest(bars) AS b FROM parsed WHERE bars IS NOT NULL
), landed AS (
  SELECT DISTINCT ticker, make_timestamp(try_cast(b[1] AS BIGINT) * 1000) AS open_time
  FROM bars WHERE len(b) = 12 AND try_cast(b[1] AS BIGINT) IS NOT NULL
)
SELECT ticker, max(open_time) AS latest_open_time, count(*) AS n_bars FROM landed GROUP BY ticker
