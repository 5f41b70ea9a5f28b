SELECT order_month, category,
       (row_number() OVER (PARTITION BY order_month, category ORDER BY total DESC, item_id))::INTEGER
           AS position,
       item_id, name, units, total
FROM (SELECT date_trunc('month', order_date)::DATE AS order_month, category, item_id, name,
             sum(quantity)::BIGINT AS units, sum(amount)::DECIMAL(31, 2) AS total
      FROM pairs JOIN item_catalog USING (item_id)
      WHERE source = 'snapshot' AND amount IS NOT NULL
        AND category IN ('Electronics', 'Clothing', 'Books')
      GROUP BY ALL)
QUALIFY position <= 10
