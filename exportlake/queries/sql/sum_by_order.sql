SELECT order_date, order_id, customer_id, customer_name, total FROM order_totals
WHERE source = 'snapshot'
