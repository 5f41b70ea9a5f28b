SELECT DISTINCT item_id, write_time, old_image.price AS old_price, new_image.price AS new_price,
       new_price::DOUBLE / old_price::DOUBLE AS change_ratio
FROM item_changes
WHERE old_price > 0 AND 4 * abs(new_price - old_price) >= old_price
