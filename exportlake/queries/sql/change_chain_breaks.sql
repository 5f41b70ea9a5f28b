WITH steps AS (
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY pk, sk, timezone('UTC', write_time)::DATE
                               ORDER BY write_time DESC, export_id DESC) = 1
    UNION ALL BY NAME
    SELECT pk, sk, struct_pack(*COLUMNS(* EXCLUDE (pk, sk))) AS new_image FROM customer_order
)
SELECT export_id, pk, sk, write_time,
       CASE WHEN expected IS NULL THEN 'missed_insert' WHEN old_image IS NULL THEN 'missed_delete'
            ELSE 'missed_update' END AS problem
FROM (SELECT *, lag(new_image) OVER (PARTITION BY pk, sk ORDER BY write_time NULLS FIRST) AS expected
      FROM steps)
WHERE write_time IS NOT NULL AND old_image IS DISTINCT FROM expected
