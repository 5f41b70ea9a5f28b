WITH stored AS (
    SELECT * FROM dated_rows WHERE source = 'snapshot'
), typed AS (
    SELECT pk, sk, 'customer' AS target, customer_id, name, email
    FROM stored WHERE entity_type = 'CUSTOMER'
    UNION ALL BY NAME
    SELECT pk, sk, 'order' AS target, order_id, customer_id, timezone('UTC', instant) AS order_time,
           instant::DATE AS order_date
    FROM stored WHERE entity_type = 'ORDER' AND instant IS NOT NULL
    UNION ALL BY NAME
    SELECT pk, sk, 'order_item' AS target, order_id, item_id, item_name, price, quantity
    FROM stored WHERE entity_type = 'ORDER_ITEM'
)
SELECT * FROM typed
UNION ALL BY NAME
SELECT pk, sk, 'rejected' AS target FROM stored ANTI JOIN typed USING (pk, sk)
