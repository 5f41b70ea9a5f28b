SELECT order_date, total FROM day_totals WHERE source = 'snapshot' ORDER BY order_date
