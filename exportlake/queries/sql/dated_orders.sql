SELECT order_date, customer_id, sum(amount) AS total
FROM shop_orders LEFT JOIN shop_lines USING (source, order_id)
WHERE source = 'snapshot'
GROUP BY order_key, order_date, customer_id
