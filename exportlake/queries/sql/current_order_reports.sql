SELECT order_date, day.total AS day_total, order_id, customer_id, customer_name, top.total, items
FROM top_orders AS top JOIN day_totals AS day USING (source, order_date)
WHERE source = 'current' AND order_date = DATE '2025-03-14'
