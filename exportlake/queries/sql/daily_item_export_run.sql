WITH runs AS (
    SELECT *, row_number() OVER (ORDER BY window_end, export_id) AS run_no
    FROM export_windows WHERE table_name = 'Item'
), exported AS (
    SELECT run_no, item_id, kind FROM net_item_changes JOIN runs USING (export_id) WHERE NOT gapless
)
SELECT export_id, run_date AS report_day,
       (SELECT count(*) FROM exported WHERE run_no = runs.run_no AND kind = 'insert') AS inserts,
       (SELECT count(*) FROM exported WHERE run_no = runs.run_no AND kind = 'update') AS updates,
       (SELECT count(*) FROM exported WHERE run_no = runs.run_no AND kind = 'delete') AS deletes,
       (SELECT count(DISTINCT item_id) FROM exported WHERE run_no <= runs.run_no AND kind = 'insert') AS total_items
FROM runs
