WITH known AS (
    SELECT * FROM dated_rows
    WHERE source = 'snapshot' AND entity_type IN ('CUSTOMER', 'ORDER', 'ORDER_ITEM')
), c AS (FROM known WHERE entity_type = 'CUSTOMER'
), o AS (FROM known WHERE entity_type = 'ORDER'
), l AS (FROM known WHERE entity_type = 'ORDER_ITEM')
SELECT pk, sk, 'unknown_entity' AS problem FROM customer_order ANTI JOIN known USING (pk, sk)
UNION ALL
SELECT pk, sk, 'key_mismatch' FROM known
WHERE [pk, sk] IS DISTINCT FROM CASE entity_type
    WHEN 'CUSTOMER' THEN ['CUSTOMER#' || customer_id, 'CUSTOMER#' || customer_id]
    WHEN 'ORDER' THEN ['CUSTOMER#' || customer_id, 'ORDER#' || order_id]
    ELSE ['ORDER#' || order_id, 'ORDER_ITEM#' || item_id] END
UNION ALL SELECT pk, sk, 'bad_date' FROM known WHERE instant IS NULL
UNION ALL SELECT pk, sk, 'bad_amount' FROM l WHERE (price >= 0 AND quantity >= 1) IS NOT TRUE
UNION ALL SELECT pk, sk, 'orphan_line' FROM l ANTI JOIN o USING (order_id)
UNION ALL SELECT pk, sk, 'empty_order' FROM o ANTI JOIN l USING (order_id)
UNION ALL SELECT pk, sk, 'missing_customer' FROM o ANTI JOIN c USING (customer_id)
UNION ALL SELECT pk, sk, 'repeated_id' FROM o QUALIFY count(order_id) OVER (PARTITION BY order_id) > 1
UNION ALL
SELECT pk, sk, 'repeated_id' FROM c QUALIFY count(customer_id) OVER (PARTITION BY customer_id) > 1
