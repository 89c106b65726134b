-- How often each symbol was the most profitable in a sliding window (DuckDB).
WITH p AS (
  SELECT to_timestamp((epoch(event_time)::BIGINT // 300) * 300 + 300 * k) AS window_end, symbol,
         sum(close::DECIMAL(28,8) - open::DECIMAL(28,8))::DECIMAL(38,18) / count(*) AS exact_profit
  FROM price_ticks, (VALUES (1), (2)) w(k)
  WHERE symbol IS NOT NULL AND isfinite(open) AND isfinite(close)
  GROUP BY 1, 2),
winners AS (
  SELECT window_end, symbol FROM p
  QUALIFY row_number() OVER (PARTITION BY window_end ORDER BY exact_profit DESC, symbol) = 1)
SELECT symbol, count(*) AS wins, min(window_end) AS first_win, max(window_end) AS last_win
FROM winners GROUP BY symbol
