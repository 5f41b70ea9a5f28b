SELECT order_id, item_id, item_name, price, quantity FROM customer_order
WHERE entity_type = 'ORDER_ITEM'
