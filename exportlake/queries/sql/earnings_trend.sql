WITH sold AS (
    SELECT order_date, count(DISTINCT order_id) AS orders, sum(amount) AS amount
    FROM pairs WHERE source = 'snapshot'
    GROUP BY order_date
), calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date
    FROM sold
)
SELECT order_date, coalesce(orders, 0) AS order_count, coalesce(amount, 0)::DECIMAL(31, 2) AS total,
       (sum(total) OVER (ORDER BY order_date ROWS 6 PRECEDING))::DECIMAL(31, 2) AS week_total,
       (sum(total) OVER (PARTITION BY date_trunc('month', order_date) ORDER BY order_date))::DECIMAL(31, 2)
           AS month_total
FROM calendar LEFT JOIN sold USING (order_date)
ORDER BY order_date
