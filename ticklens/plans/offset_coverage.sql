-- Offset range, gaps and repeated records per topic partition (DuckDB).
SELECT topic, "partition", count(*) AS rows, count(DISTINCT "offset") AS records,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) - count(DISTINCT "offset") AS repeated,
       min("timestamp") AS first_arrival, max("timestamp") AS last_arrival
FROM tick_messages GROUP BY 1, 2
