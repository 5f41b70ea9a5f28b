SELECT order_date, total FROM day_totals
WHERE source = 'snapshot' AND order_date = DATE '2025-02-28'
