WITH rebuilt AS (
    SELECT export_time, item_id, new_image AS image
    FROM (SELECT DISTINCT export_time FROM item_snapshots)
    JOIN (SELECT item_id, {'category': category, 'name': name, 'price': price} AS new_image
          FROM item_catalog
          UNION ALL BY NAME
          SELECT * FROM item_changes)
      ON write_time IS NULL OR write_time < export_time
    QUALIFY row_number() OVER (
        PARTITION BY export_time, item_id ORDER BY write_time DESC NULLS LAST, export_id DESC) = 1
), exported AS (
    SELECT export_time, item_id, {'category': category, 'name': name, 'price': price} AS image
    FROM item_snapshots
)
SELECT export_time, item_id,
       CASE WHEN rebuilt.image IS NULL THEN 'missing' WHEN exported.image IS NULL THEN 'extra'
            ELSE 'different' END AS problem,
       rebuilt.image.price AS rebuilt_price, exported.image.price AS snapshot_price
FROM rebuilt FULL JOIN exported USING (export_time, item_id)
WHERE rebuilt.image IS DISTINCT FROM exported.image
