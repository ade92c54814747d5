-- Per exchange ticker, the day to fetch from again: latest landed day, else the feed start.
WITH parsed AS (
  SELECT ticker, CASE WHEN json_valid(body) THEN json_transform(body, '[["VARCHAR"]]') END AS bars
  FROM cex_responses
), bars AS (SELECT ticker, unnest(bars) AS b FROM parsed WHERE bars IS NOT NULL),
landed AS (
  SELECT ticker, max(CAST(make_timestamp(try_cast(b[1] AS BIGINT) * 1000) AS DATE)) AS last_day
  FROM bars WHERE len(b) = 12 AND try_cast(b[1] AS BIGINT) IS NOT NULL GROUP BY ticker
), names AS (SELECT DISTINCT ticker_name FROM tickers WHERE ticker_src_cat = 'cex')
SELECT n.ticker_name, coalesce(l.last_day, DATE '2017-09-01') AS resume_date, l.last_day IS NOT NULL AS has_data
FROM names n LEFT JOIN landed l ON l.ticker = n.ticker_name
