-- Mean close of each picked symbol in its window and in the next one that shares no tick with it (DuckDB).
WITH price AS (
  SELECT (epoch(event_time)::BIGINT // 300) * 300 + 300 * k AS e, symbol, sum(close::DECIMAL(28,8))::DOUBLE / count(*) AS p
  FROM price_ticks, (VALUES (1), (2)) w(k) WHERE symbol IS NOT NULL AND isfinite(close) GROUP BY 1, 2),
profit AS (
  SELECT (epoch(event_time)::BIGINT // 300) * 300 + 300 * k AS e, symbol,
         sum(close::DECIMAL(28,8) - open::DECIMAL(28,8))::DECIMAL(38,18) / count(*) AS gain
  FROM price_ticks, (VALUES (1), (2)) w(k)
  WHERE symbol IS NOT NULL AND isfinite(open) AND isfinite(close) GROUP BY 1, 2),
vol AS (
  SELECT (epoch(event_time)::BIGINT // 600) * 600 + 600 AS e, symbol, sum(abs(volume::DECIMAL(28,8))) AS v
  FROM price_ticks WHERE symbol IS NOT NULL AND isfinite(volume) GROUP BY 1, 2),
total AS (
  SELECT g.e, g.symbol, sum(coalesce(v, 0)) OVER (PARTITION BY g.symbol ORDER BY g.e) AS c
  FROM (SELECT symbol, unnest(range(min(e), (SELECT max(e) FROM vol) + 1, 600)) AS e FROM vol GROUP BY symbol) g
  LEFT JOIN vol USING (e, symbol)),
pick AS (
  (SELECT 'profit' AS rule, e, symbol FROM profit QUALIFY row_number() OVER (PARTITION BY e ORDER BY gain DESC, symbol) = 1)
  UNION ALL
  (SELECT 'volume', e, symbol FROM total QUALIFY row_number() OVER (PARTITION BY e ORDER BY c DESC, symbol) = 1))
SELECT rule, to_timestamp(pick.e) AS window_end, pick.symbol, a.p AS entry_price, b.p AS exit_price,
       b.p / nullif(a.p, 0) AS growth
FROM pick LEFT JOIN price a ON a.e = pick.e AND a.symbol = pick.symbol
LEFT JOIN price b ON b.e = pick.e + 600 AND b.symbol = pick.symbol
