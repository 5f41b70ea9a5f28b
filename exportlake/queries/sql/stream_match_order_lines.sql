WITH inserts AS (
    SELECT pk, sk, write_time, new_image.* FROM order_changes WHERE old_image IS NULL
)
SELECT pk, sk, l.order_id, l.write_time AS line_write_time,
       (price::DECIMAL(20, 2) * quantity)::DECIMAL(21, 2) AS amount, o.order_id IS NOT NULL AS matched,
       customer_id, o.write_time AS order_write_time
FROM (SELECT DISTINCT pk, sk, write_time, order_id, price, quantity
      FROM inserts WHERE entity_type = 'ORDER_ITEM') AS l
LEFT JOIN (SELECT DISTINCT order_id, customer_id, write_time
           FROM inserts WHERE entity_type = 'ORDER') AS o
  ON o.order_id = l.order_id AND abs(epoch_us(o.write_time) - epoch_us(l.write_time)) <= 48 * 3600e6
