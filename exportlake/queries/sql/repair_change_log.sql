WITH periods AS (
    SELECT export_time, lag(export_time) OVER (ORDER BY export_time) AS previous_time
    FROM (SELECT DISTINCT export_time FROM item_snapshots)
), exported AS (
    SELECT export_time, item_id, {'category': category, 'name': name, 'price': price} AS image
    FROM (SELECT * FROM item_snapshots UNION ALL BY NAME SELECT * FROM item_catalog)
), expected AS (
    SELECT export_time, item_id, image
    FROM (SELECT periods.export_time, item_id, image
          FROM periods JOIN exported ON exported.export_time IS NOT DISTINCT FROM previous_time
          UNION ALL BY NAME
          SELECT export_time, item_id, new_image AS image, write_time, export_id
          FROM periods JOIN item_changes
            ON write_time < export_time AND write_time >= coalesce(previous_time, '-infinity'))
    QUALIFY row_number() OVER (
        PARTITION BY export_time, item_id ORDER BY write_time DESC NULLS LAST, export_id DESC) = 1
)
SELECT export_time, item_id,
       CASE WHEN actual.image IS NULL THEN 'delete' WHEN expected.image IS NULL THEN 'insert'
            ELSE 'update' END AS kind,
       expected.image.category AS old_category, expected.image.name AS old_name,
       expected.image.price AS old_price, actual.image.category AS new_category,
       actual.image.name AS new_name, actual.image.price AS new_price
FROM expected
FULL JOIN (SELECT * FROM exported WHERE export_time IS NOT NULL) AS actual USING (export_time, item_id)
WHERE expected.image IS DISTINCT FROM actual.image
