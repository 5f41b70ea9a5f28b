SELECT order_id, customer_id, order_date FROM shop_orders WHERE source = 'snapshot'
