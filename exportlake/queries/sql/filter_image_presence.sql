SELECT export_id, item_id, write_time,
       CASE WHEN old_image IS NULL THEN 'insert' WHEN new_image IS NULL THEN 'delete'
            ELSE 'update' END AS kind
FROM item_changes
WHERE old_image IS NOT NULL OR new_image IS NOT NULL
