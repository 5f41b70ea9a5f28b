WITH decided AS (
    SELECT * FROM order_changes WHERE write_time <= TIMESTAMPTZ '2025-03-14 15:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY pk, sk ORDER BY write_time DESC, export_id DESC) = 1
), rows_then AS (
    SELECT * FROM customer_order ANTI JOIN decided USING (pk, sk)
    UNION ALL
    SELECT pk, sk, new_image.* FROM decided WHERE new_image IS NOT NULL
)
SELECT 'put' AS op, * FROM (SELECT * FROM rows_then EXCEPT SELECT * EXCLUDE (changed_at) FROM current_rows)
UNION ALL BY NAME
SELECT 'delete' AS op, pk, sk FROM current_rows ANTI JOIN rows_then USING (pk, sk)
