-- The four largest absolute volumes within each 10-minute window (DuckDB).
WITH v AS (
  SELECT to_timestamp((epoch(event_time)::BIGINT // 600) * 600 + 600) AS window_end, symbol,
         sum(abs(volume::DECIMAL(28,8))) AS v
  FROM price_ticks WHERE symbol IS NOT NULL AND isfinite(volume) GROUP BY 1, 2)
SELECT window_end, (row_number() OVER (PARTITION BY window_end ORDER BY v DESC, symbol))::INT AS rank,
       symbol, v::DOUBLE AS volume
FROM v QUALIFY rank <= 4
