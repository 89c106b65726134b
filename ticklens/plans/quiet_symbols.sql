-- Symbols with ticks in the window ending W - 5 min but none in the window ending W (DuckDB).
WITH w AS (
  SELECT (epoch(event_time)::BIGINT // 300) * 300 + 300 * k AS e, symbol, max(event_time) AS last_seen
  FROM price_ticks, (VALUES (1), (2)) x(k)
  WHERE symbol IS NOT NULL AND isfinite(close)
  GROUP BY 1, 2)
SELECT to_timestamp(p.e + 300) AS window_end, p.symbol, p.last_seen
FROM w p
WHERE p.e + 300 <= (SELECT max(e) FROM w)
  AND NOT EXISTS (SELECT 1 FROM w c WHERE c.symbol = p.symbol AND c.e = p.e + 300)
