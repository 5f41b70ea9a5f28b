SELECT order_date, count(DISTINCT order_id) AS order_count, sum(amount)::DECIMAL(31, 2) AS total
FROM pairs JOIN item_catalog USING (item_id)
WHERE source = 'snapshot' AND category = 'Books'
  AND order_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-31'
GROUP BY order_date
