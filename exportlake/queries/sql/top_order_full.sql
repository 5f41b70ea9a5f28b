SELECT order_id, customer_id, customer_name, total, items FROM top_orders
WHERE source = 'snapshot' AND order_date = DATE '2025-02-28'
