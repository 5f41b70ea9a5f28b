SELECT category, count(*) AS total_items, min(price) AS min_price, max(price) AS max_price
FROM current_items
GROUP BY category
