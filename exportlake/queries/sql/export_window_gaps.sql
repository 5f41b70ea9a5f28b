WITH runs AS (
    SELECT *, least(window_start, lag(window_end) OVER (ORDER BY window_end, export_id)) AS gap_start
    FROM export_windows WHERE table_name = 'Item' AND window_start < window_end
)
SELECT export_id, window_start, window_end, epoch_us(window_start) - epoch_us(gap_start) AS gap_micros,
       count(*) FILTER (write_time >= window_start) AS covered_writes,
       count(*) FILTER (write_time < window_start) AS missed_writes,
       count(DISTINCT item_id) FILTER (write_time < window_start) AS missed_items
FROM runs LEFT JOIN valid_writes ON write_time >= gap_start AND write_time < window_end
GROUP BY ALL
