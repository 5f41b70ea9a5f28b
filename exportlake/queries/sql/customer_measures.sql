SELECT customer_id, DATE '2025-02-28' - max(order_date) AS recency_days,
       count(DISTINCT order_key) AS order_count, coalesce(sum(amount), 0) AS total
FROM shop_orders LEFT JOIN shop_lines USING (source, order_id)
WHERE source = 'snapshot' AND customer_id IS NOT NULL AND order_date <= DATE '2025-02-28'
GROUP BY customer_id
