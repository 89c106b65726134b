-- Mean close per symbol over 10-minute windows sliding every 5 minutes (DuckDB).
SELECT to_timestamp((epoch(event_time)::BIGINT // 300) * 300 + 300 * k) AS window_end, symbol,
       sum(close::DECIMAL(28,8))::DOUBLE / count(*) AS avg_close, count(*) AS n
FROM price_ticks, (VALUES (1), (2)) w(k)
WHERE symbol IS NOT NULL AND isfinite(close)
GROUP BY 1, 2
