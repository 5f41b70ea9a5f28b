SELECT customer_id, count(*) FILTER (order_date < DATE '2025-02-01') AS past_orders,
       bool_or(order_date BETWEEN DATE '2025-02-01' AND DATE '2025-02-28') AS ordered_again
FROM shop_orders
WHERE source = 'snapshot' AND customer_id IS NOT NULL
GROUP BY customer_id
HAVING past_orders > 0
