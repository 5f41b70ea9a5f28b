SELECT (SELECT count(*) FROM current_items) AS total_items,
       (SELECT count(new_image) FROM latest_item_changes) AS log_items
