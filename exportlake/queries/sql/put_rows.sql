WITH batch AS (
    SELECT item_id, category, name, price, description FROM valid_writes WHERE op = 'put'
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY write_time DESC, write_id DESC) = 1
)
SELECT *, 'kept' AS action FROM item_catalog ANTI JOIN batch USING (item_id)
UNION ALL
SELECT *, if(item_id IN (SELECT item_id FROM item_catalog), 'replaced', 'inserted') FROM batch
