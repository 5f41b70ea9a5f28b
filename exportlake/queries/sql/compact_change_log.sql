WITH oldest AS (
    SELECT pk, sk, old_image, count(DISTINCT export_id) OVER (PARTITION BY pk, sk) AS exports
    FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY pk, sk ORDER BY write_time, export_id) = 1
)
SELECT pk, sk, write_time,
       CASE WHEN oldest.old_image IS NULL THEN if(new_image IS NULL, 'transient', 'insert')
            ELSE if(new_image IS NULL, 'delete', 'update') END AS kind,
       exports, new_image, oldest.old_image
FROM latest_order_changes JOIN oldest USING (pk, sk)
