-- Mean close minus mean open per symbol and sliding window (DuckDB).
SELECT to_timestamp((epoch(event_time)::BIGINT // 300) * 300 + 300 * k) AS window_end, symbol,
       sum(close::DECIMAL(28,8) - open::DECIMAL(28,8))::DOUBLE / count(*) AS profit, count(*) AS n
FROM price_ticks, (VALUES (1), (2)) w(k)
WHERE symbol IS NOT NULL AND isfinite(open) AND isfinite(close)
GROUP BY 1, 2
