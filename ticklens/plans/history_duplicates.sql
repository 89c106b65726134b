-- Tick history rows stored more than once, with their number of copies (DuckDB).
SELECT symbol, event_time, open, high, low, close, volume, count(*) AS copies
FROM price_ticks GROUP BY ALL HAVING count(*) > 1
