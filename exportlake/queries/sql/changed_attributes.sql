WITH updates AS (
    SELECT DISTINCT * FROM order_changes WHERE old_image IS NOT NULL AND new_image IS NOT NULL
), sides AS (
    SELECT export_id, pk, sk, write_time, 'old' AS side, old_image.* FROM updates
    UNION ALL
    SELECT export_id, pk, sk, write_time, 'new', new_image.* FROM updates
), cells AS (
    FROM (SELECT * REPLACE (price::VARCHAR AS price, quantity::VARCHAR AS quantity) FROM sides)
    UNPIVOT INCLUDE NULLS (cell FOR attribute IN (
        customer_id, date_text, entity_type, order_id, email, name, item_id, item_name, price, quantity))
)
SELECT export_id, pk, sk, attribute, write_time,
       max(cell) FILTER (side = 'old') AS old_value, max(cell) FILTER (side = 'new') AS new_value
FROM cells
GROUP BY ALL
HAVING old_value IS DISTINCT FROM new_value
