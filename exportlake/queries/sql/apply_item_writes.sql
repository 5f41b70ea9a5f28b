WITH steps AS (
    SELECT 'put' AS op, * FROM item_catalog UNION ALL BY NAME SELECT * FROM valid_writes
), replayed AS (
    SELECT item_id, op, category, name, price,
           last_value(CASE op WHEN 'put' THEN [description] WHEN 'delete' THEN [NULL] END IGNORE NULLS)
               OVER in_order AS kept,
           lead(op) OVER in_order IS NULL AS is_last
    FROM steps
    WINDOW in_order AS (PARTITION BY item_id ORDER BY write_time NULLS FIRST, write_id)
)
SELECT item_id, category, name, price, kept[1] AS description
FROM replayed WHERE is_last AND op != 'delete'
