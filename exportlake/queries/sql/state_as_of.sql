WITH decided AS (
    SELECT * FROM order_changes WHERE write_time <= TIMESTAMPTZ '2025-03-14 15:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY pk, sk ORDER BY write_time DESC, export_id DESC) = 1
)
SELECT *, NULL::TIMESTAMPTZ AS changed_at FROM customer_order ANTI JOIN decided USING (pk, sk)
UNION ALL
SELECT pk, sk, new_image.*, write_time FROM decided WHERE new_image IS NOT NULL
