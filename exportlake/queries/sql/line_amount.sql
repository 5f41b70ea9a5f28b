SELECT order_id, item_id, amount::DECIMAL(21, 2) AS amount FROM shop_lines WHERE source = 'snapshot'
