WITH new_lines AS (
    SELECT pk, sk, new_image.item_id, try_cast(new_image.date_text AS TIMESTAMPTZ) AS order_time,
           new_image.price AS line_price
    FROM order_changes
    WHERE old_image IS NULL AND new_image.entity_type = 'ORDER_ITEM'
      AND new_image.date_text IN (SELECT date_text FROM dated_rows WHERE instant IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY pk, sk ORDER BY write_time, export_id) = 1
), states AS (
    SELECT item_id, true AS present, price FROM item_catalog
    UNION ALL BY NAME
    SELECT item_id, write_time, export_id, new_image IS NOT NULL AS present, new_image.price
    FROM item_changes
)
SELECT new_lines.*, price AS list_price,
       CASE WHEN present IS NOT TRUE THEN 'no_item'
            WHEN line_price IS NULL OR price IS NULL THEN 'no_price'
            WHEN line_price = price THEN 'equal' WHEN line_price > price THEN 'above'
            ELSE 'below' END AS status
FROM new_lines
LEFT JOIN states ON states.item_id = new_lines.item_id AND coalesce(write_time <= order_time, true)
QUALIFY row_number() OVER (PARTITION BY pk, sk ORDER BY write_time DESC NULLS LAST, export_id DESC) = 1
