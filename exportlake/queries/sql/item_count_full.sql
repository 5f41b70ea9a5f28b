SELECT count(item_id) AS total_items FROM item_catalog
