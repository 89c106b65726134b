-- All symbols of each sliding window ranked by exact profit, ties to the smaller symbol (DuckDB).
WITH p AS (
  SELECT to_timestamp((epoch(event_time)::BIGINT // 300) * 300 + 300 * k) AS window_end, symbol,
         sum(close::DECIMAL(28,8) - open::DECIMAL(28,8))::DOUBLE / count(*) AS profit,
         sum(close::DECIMAL(28,8) - open::DECIMAL(28,8))::DECIMAL(38,18) / count(*) AS exact_profit
  FROM price_ticks, (VALUES (1), (2)) w(k)
  WHERE symbol IS NOT NULL AND isfinite(open) AND isfinite(close)
  GROUP BY 1, 2)
SELECT window_end, (row_number() OVER (PARTITION BY window_end ORDER BY exact_profit DESC, symbol))::INT AS rank,
       symbol, profit
FROM p
