-- Absolute traded volume per symbol and 10-minute tumbling window (DuckDB).
SELECT to_timestamp((epoch(event_time)::BIGINT // 600) * 600 + 600) AS window_end, symbol,
       sum(abs(volume::DECIMAL(28,8)))::DOUBLE AS volume, count(*) AS n
FROM price_ticks
WHERE symbol IS NOT NULL AND isfinite(volume)
GROUP BY 1, 2
