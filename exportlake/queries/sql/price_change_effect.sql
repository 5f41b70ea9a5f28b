WITH repricings AS (
    SELECT item_id, write_time, old_image.price AS old_price, new_image.price AS new_price
    FROM item_changes
    QUALIFY row_number() OVER (PARTITION BY item_id, write_time ORDER BY export_id DESC) = 1
), sales AS (
    SELECT item_id, quantity, epoch_us(instant) AS sold_at
    FROM dated_rows SEMI JOIN order_changes USING (pk, sk)
    WHERE source = 'current' AND entity_type = 'ORDER_ITEM'
)
SELECT item_id, write_time, old_price, new_price,
       coalesce(sum(quantity) FILTER (hours >= -72 AND hours < 0), 0)::BIGINT AS units_before,
       coalesce(sum(quantity) FILTER (hours >= 0 AND hours < 72), 0)::BIGINT AS units_after
FROM (SELECT *, (sold_at - epoch_us(write_time)) / 3600e6 AS hours
      FROM repricings LEFT JOIN sales USING (item_id))
WHERE old_price != new_price
GROUP BY ALL
