SELECT order_date, day.total AS earnings, order_id AS top_order_id, customer_id AS top_customer_id,
       top.total AS top_total, len(items) AS top_lines
FROM day_totals AS day LEFT JOIN top_orders AS top USING (source, order_date)
WHERE source = 'snapshot'
