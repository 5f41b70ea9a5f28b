WITH states AS (
    SELECT item_id, NULL::TIMESTAMPTZ AS valid_from,
           {'category': category, 'name': name, 'price': price} AS image
    FROM item_catalog
    UNION ALL
    SELECT item_id, write_time, new_image FROM item_changes
    QUALIFY row_number() OVER (PARTITION BY item_id, write_time ORDER BY export_id DESC) = 1
), effective AS (
    SELECT * FROM states
    QUALIFY image IS DISTINCT FROM lag(image) OVER (PARTITION BY item_id ORDER BY valid_from NULLS FIRST)
), intervals AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY item_id ORDER BY valid_from NULLS FIRST) AS valid_to
    FROM effective
)
SELECT item_id,
       (row_number() OVER (PARTITION BY item_id ORDER BY valid_from NULLS FIRST))::INTEGER AS version,
       image.*, valid_from, valid_to, valid_to IS NULL AS is_current
FROM intervals WHERE image IS NOT NULL
