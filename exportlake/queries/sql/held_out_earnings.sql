SELECT order_date, coalesce(total, 0) AS actual
FROM (SELECT DATE '2025-02-14' + range::INTEGER AS order_date FROM range(14))
LEFT JOIN (FROM day_totals WHERE source = 'snapshot') USING (order_date)
