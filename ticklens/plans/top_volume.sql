-- The four symbols with the largest cumulative absolute volume at every 10-minute interval (DuckDB).
WITH vol AS (
  SELECT (epoch(event_time)::BIGINT // 600) * 600 + 600 AS e, symbol, sum(abs(volume::DECIMAL(28,8))) AS v
  FROM price_ticks WHERE symbol IS NOT NULL AND isfinite(volume) GROUP BY 1, 2),
grid AS (
  SELECT symbol, unnest(range(lo, (SELECT max(e) FROM vol) + 1, 600)) AS e
  FROM (SELECT symbol, min(e) AS lo FROM vol GROUP BY symbol)),
cum AS (
  SELECT e, symbol, sum(coalesce(v, 0)) OVER (PARTITION BY symbol ORDER BY e) AS c
  FROM grid LEFT JOIN vol USING (e, symbol))
SELECT to_timestamp(e) AS window_end, (row_number() OVER (PARTITION BY e ORDER BY c DESC, symbol))::INT AS rank,
       symbol, c::DOUBLE AS cum_volume
FROM cum
QUALIFY rank <= 4
