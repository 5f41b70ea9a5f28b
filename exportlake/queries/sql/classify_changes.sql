WITH flagged AS (
    SELECT 'CustomerOrder' AS table_name, export_id, [pk, sk] AS row_key, old_image IS NOT NULL AS has_old,
           new_image IS NOT NULL AS has_new, old_image IS NOT DISTINCT FROM new_image AS is_same
    FROM order_changes
    UNION ALL
    SELECT 'Item', export_id, [item_id], old_image IS NOT NULL, new_image IS NOT NULL,
           old_image IS NOT DISTINCT FROM new_image
    FROM item_changes
)
SELECT table_name, export_id,
       count(DISTINCT row_key) FILTER (has_new AND NOT has_old) AS inserts,
       count(DISTINCT row_key) FILTER (has_new AND has_old) AS updates,
       count(DISTINCT row_key) FILTER (has_old AND NOT has_new) AS deletes,
       count(DISTINCT row_key) FILTER (NOT has_old AND NOT has_new) AS imageless,
       count(DISTINCT row_key) FILTER (has_old AND is_same) AS unchanged,
       count(*) - count(DISTINCT row_key) AS repeats
FROM flagged
GROUP BY ALL
