WITH deleted AS (
    SELECT pk FROM latest_order_changes
    WHERE starts_with(pk, 'CUSTOMER#') AND pk = sk AND new_image IS NULL
), remaining AS (
    SELECT * FROM customer_order ANTI JOIN deleted USING (pk)
)
SELECT * FROM remaining
WHERE NOT (starts_with(pk, 'ORDER#')
           AND pk IN (SELECT sk FROM customer_order SEMI JOIN deleted USING (pk))
           AND pk NOT IN (SELECT sk FROM remaining WHERE starts_with(pk, 'CUSTOMER#')))
