SELECT pk, sk,
       CASE WHEN entity_type IN ('CUSTOMER', 'ORDER') THEN 'CUSTOMER#' || customer_id
            WHEN entity_type = 'ORDER_ITEM' THEN 'ORDER#' || order_id END AS built_pk,
       CASE entity_type WHEN 'CUSTOMER' THEN 'CUSTOMER#' || customer_id
                        WHEN 'ORDER' THEN 'ORDER#' || order_id
                        WHEN 'ORDER_ITEM' THEN 'ORDER_ITEM#' || item_id END AS built_sk
FROM customer_order
