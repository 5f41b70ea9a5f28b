SELECT delivery, delivery = 1 AS created, count(item_id) AS visible_rows,
       count(DISTINCT item_id) AS visible_items,
       count(old_image) FILTER (new_image IS NULL) AS visible_deletes
FROM (VALUES (1), (2)) AS deliveries (delivery)
LEFT JOIN item_changes ON delivery = 2 OR write_time < TIMESTAMPTZ '2025-03-16 00:00:00+00'
GROUP BY delivery
