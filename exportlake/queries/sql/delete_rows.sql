SELECT * FROM item_catalog
WHERE item_id NOT IN (SELECT item_id FROM valid_writes WHERE op = 'delete')
