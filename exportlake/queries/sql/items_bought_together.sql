WITH popularity AS (SELECT item_id, count(*) AS orders FROM basket_items GROUP BY item_id)
SELECT item_a, item_b, together, a.orders AS orders_a, b.orders AS orders_b,
       together * (SELECT count(DISTINCT order_id) FROM basket_items) / (a.orders * b.orders) AS lift
FROM (SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS together
      FROM basket_items AS a JOIN basket_items AS b ON a.order_id = b.order_id AND a.item_id < b.item_id
      GROUP BY ALL HAVING together >= 3)
JOIN popularity AS a ON a.item_id = item_a
JOIN popularity AS b ON b.item_id = item_b
