SELECT export_id, write_id, write_time, op, item_id
FROM export_windows JOIN item_writes ON write_time >= window_start AND write_time < window_end
WHERE table_name = 'Item'
