WITH steps AS (
    SELECT export_time, lag(export_time) OVER (ORDER BY export_time) AS previous_time
    FROM (SELECT DISTINCT export_time FROM item_snapshots)
    QUALIFY previous_time IS NOT NULL
), earlier AS (
    SELECT steps.export_time, item_id, category, name, price
    FROM steps JOIN item_snapshots ON item_snapshots.export_time = previous_time
), later AS (
    SELECT * FROM item_snapshots SEMI JOIN steps USING (export_time)
)
SELECT export_time, item_id,
       CASE WHEN earlier.item_id IS NULL THEN 'insert' WHEN later.item_id IS NULL THEN 'delete'
            ELSE 'update' END AS kind,
       earlier.category AS old_category, earlier.name AS old_name, earlier.price AS old_price,
       later.category AS new_category, later.name AS new_name, later.price AS new_price
FROM earlier FULL JOIN later USING (export_time, item_id)
WHERE kind != 'update'
   OR (old_category, old_name, old_price) IS DISTINCT FROM (new_category, new_name, new_price)
