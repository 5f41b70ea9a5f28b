SELECT order_date, total FROM day_totals
WHERE source = 'log' AND order_date = DATE '2025-03-14'
