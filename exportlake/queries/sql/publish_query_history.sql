WITH by_total AS (
    SELECT 'SELECT order_id, SUM(price * quantity) AS order_total FROM customer_order WHERE entity_type = ? '
        || 'GROUP BY order_id ORDER BY order_total DESC NULLS LAST, order_id NULLS LAST' AS statement
), runs AS (
    SELECT 1 AS run_no, statement, ['ORDER_ITEM'] AS parameters, 'SUCCEEDED' AS state FROM by_total
    UNION ALL SELECT 2, 'SELECT no_such_column FROM customer_order', [], 'FAILED'
    UNION ALL SELECT 3, statement, ['x'' OR ''1''=''1'], 'SUCCEEDED' FROM by_total
), records AS (
    SELECT run_no, order_id, sum(price::DECIMAL(20, 2) * quantity)::DECIMAL(31, 2) AS order_total,
           row_number() OVER (PARTITION BY run_no ORDER BY order_total DESC NULLS LAST, order_id NULLS LAST) AS row_no
    FROM runs JOIN customer_order ON entity_type = parameters[1]
    GROUP BY run_no, order_id
)
SELECT run_no, coalesce(row_no, 0) AS row_no, statement, parameters, state,
       nullif(order_id, '') AS order_id, order_total
FROM runs LEFT JOIN records USING (run_no)
