-- One-minute partial totals per symbol (DuckDB).
SELECT to_timestamp((epoch(event_time)::BIGINT // 60) * 60 + 60) AS pane_end, symbol,
       count(*) FILTER (WHERE isfinite(open) AND isfinite(close)) AS n_price,
       coalesce(sum(open::DECIMAL(28,8)) FILTER (WHERE isfinite(open) AND isfinite(close)), 0)::DOUBLE AS sum_open,
       coalesce(sum(close::DECIMAL(28,8)) FILTER (WHERE isfinite(open) AND isfinite(close)), 0)::DOUBLE AS sum_close,
       count(*) FILTER (WHERE isfinite(volume)) AS n_volume,
       coalesce(sum(abs(volume::DECIMAL(28,8))) FILTER (WHERE isfinite(volume)), 0)::DOUBLE AS abs_volume
FROM price_ticks WHERE symbol IS NOT NULL
GROUP BY 1, 2
