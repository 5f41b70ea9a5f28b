SELECT item_id, category, name, price, last_sold
FROM item_catalog
LEFT JOIN (SELECT item_id, max(order_date) AS last_sold FROM pairs
           WHERE source = 'snapshot' AND order_date <= DATE '2025-02-28'
           GROUP BY item_id) USING (item_id)
WHERE last_sold IS NULL OR last_sold < DATE '2025-01-30'
