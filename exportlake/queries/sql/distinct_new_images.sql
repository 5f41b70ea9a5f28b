SELECT 'CUSTOMER' AS entity_type, customer_id, customer_name AS name, email
FROM shop_customers WHERE source = 'log'
UNION ALL BY NAME
SELECT 'ORDER' AS entity_type, order_id, customer_id, order_date FROM shop_orders WHERE source = 'log'
UNION ALL BY NAME
SELECT 'ORDER_ITEM' AS entity_type, order_id, item_id, item_name, price, quantity
FROM shop_lines WHERE source = 'log'
