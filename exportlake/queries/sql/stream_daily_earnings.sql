SELECT order_date, count(*) AS line_count, sum(amount)::DECIMAL(31, 2) AS total
FROM pairs WHERE source = 'current'
GROUP BY order_date
