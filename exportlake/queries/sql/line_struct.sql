SELECT order_id, line FROM shop_lines WHERE source = 'snapshot'
