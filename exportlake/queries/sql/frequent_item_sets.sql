WITH RECURSIVE item_sets AS (
    SELECT [item_id] AS item_ids, list(order_id) AS order_ids FROM basket_items
    GROUP BY item_id HAVING count(*) >= 10
    UNION ALL
    SELECT list_append(item_ids, item_id), list(order_id)
    FROM (SELECT item_ids, unnest(order_ids) AS order_id FROM item_sets) JOIN basket_items USING (order_id)
    WHERE item_id > item_ids[-1]
    GROUP BY item_ids, item_id HAVING count(*) >= 10
)
SELECT item_ids, len(item_ids)::INTEGER AS set_size, len(order_ids) AS order_count
FROM item_sets WHERE set_size >= 2
