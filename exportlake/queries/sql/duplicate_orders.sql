WITH baskets AS (
    SELECT order_id, list_sort(list((item_id, price, quantity))) AS basket,
           sum(amount)::DECIMAL(31, 2) AS total
    FROM shop_lines WHERE source = 'snapshot'
    GROUP BY order_id
)
SELECT customer_id, date_text, order_id,
       min(order_id) OVER (PARTITION BY customer_id, date_text, basket) AS kept_order_id, total
FROM (SELECT DISTINCT customer_id, date_text, order_id FROM customer_order
      WHERE entity_type = 'ORDER' AND customer_id IS NOT NULL AND date_text IS NOT NULL)
JOIN baskets USING (order_id)
QUALIFY order_id != kept_order_id
