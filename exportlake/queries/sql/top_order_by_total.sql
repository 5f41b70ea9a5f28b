SELECT order_date, order_id, customer_id, customer_name, total FROM order_totals
WHERE source = 'snapshot'
ORDER BY total DESC NULLS LAST, order_id, customer_id, customer_name NULLS FIRST, order_date
LIMIT 1
