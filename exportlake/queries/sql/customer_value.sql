SELECT *, row_number() OVER by_total AS position,
       (sum(total) OVER by_total)::DECIMAL(31, 2) AS running_total
FROM (SELECT customer_id, count(DISTINCT order_key) AS order_count, min(order_date) AS first_date,
             max(order_date) AS last_date, coalesce(sum(amount), 0)::DECIMAL(31, 2) AS total
      FROM shop_orders LEFT JOIN shop_lines USING (source, order_id)
      WHERE source = 'snapshot' AND customer_id IS NOT NULL
      GROUP BY customer_id)
WINDOW by_total AS (ORDER BY total DESC, customer_id)
