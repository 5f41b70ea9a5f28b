WITH batch AS (
    SELECT item_id, category, name, price FROM valid_writes WHERE op = 'update'
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY write_time DESC, write_id DESC) = 1
)
SELECT *, 'kept' AS action FROM item_catalog ANTI JOIN batch USING (item_id)
UNION ALL
SELECT batch.*, description, if(stored.item_id IS NULL, 'inserted', 'updated')
FROM batch LEFT JOIN item_catalog AS stored ON stored.item_id = batch.item_id
