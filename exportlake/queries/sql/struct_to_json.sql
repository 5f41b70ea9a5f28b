SELECT order_id, to_json(line)::VARCHAR AS line FROM shop_lines WHERE source = 'snapshot'
