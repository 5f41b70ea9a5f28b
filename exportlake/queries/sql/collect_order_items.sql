SELECT pk, sk, order_id, customer_id, timezone('UTC', instant) AS order_time, total,
       coalesce(items, []) AS items
FROM dated_rows
LEFT JOIN (SELECT source, order_id, sum(amount)::DECIMAL(31, 2) AS total,
                  list(line ORDER BY item_id NULLS FIRST, item_name NULLS FIRST,
                       line.quantity NULLS FIRST, price NULLS FIRST) AS items
           FROM shop_lines GROUP BY ALL) USING (source, order_id)
WHERE source = 'snapshot' AND entity_type = 'ORDER'
