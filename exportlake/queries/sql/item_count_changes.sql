SELECT count(DISTINCT item_id) AS total_items FROM item_changes
WHERE new_image IS NOT NULL AND old_image IS NULL
