SELECT order_date AS report_day, day.total AS earnings, order_id AS top_order_id,
       nullif(customer_name, '') AS top_customer_name, top.total AS top_total,
       (SELECT count(*) FROM item_catalog) AS total_items
FROM (SELECT 'snapshot' AS source, DATE '2025-02-28' AS order_date)
LEFT JOIN day_totals AS day USING (source, order_date)
LEFT JOIN top_orders AS top USING (source, order_date)
