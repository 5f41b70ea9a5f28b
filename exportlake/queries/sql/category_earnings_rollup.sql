SELECT order_month, category, count(DISTINCT order_id) AS order_count,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(amount), 0)::DECIMAL(31, 2) AS total
FROM (SELECT date_trunc('month', order_date)::DATE AS order_month, order_id, quantity, amount,
             CASE WHEN item.item_id IS NULL THEN 'Unlisted'
                  WHEN category IN ('Electronics', 'Clothing', 'Books') THEN category
                  ELSE 'Other' END AS category
      FROM pairs LEFT JOIN item_catalog AS item ON item.item_id = pairs.item_id
      WHERE source = 'snapshot')
GROUP BY CUBE (order_month, category)
HAVING count(*) > 0
