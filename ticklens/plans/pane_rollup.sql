-- Sliding-window price totals; a pane roll-up must give the same rows (DuckDB).
SELECT to_timestamp((epoch(event_time)::BIGINT // 300) * 300 + 300 * k) AS window_end, symbol,
       count(*) AS n, sum(open::DECIMAL(28,8))::DOUBLE AS sum_open, sum(close::DECIMAL(28,8))::DOUBLE AS sum_close
FROM price_ticks, (VALUES (1), (2)) w(k)
WHERE symbol IS NOT NULL AND isfinite(open) AND isfinite(close)
GROUP BY 1, 2
