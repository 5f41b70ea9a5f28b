WITH write_dates AS (
    SELECT DISTINCT timezone('UTC', write_time)::DATE AS write_date FROM order_changes
), midnights AS (
    SELECT write_date AS midnight FROM write_dates UNION SELECT write_date + 1 FROM write_dates
), states AS (
    SELECT * FROM midnights
    JOIN (SELECT * FROM customer_order
          UNION ALL BY NAME
          SELECT pk, sk, write_time, export_id, new_image.* FROM order_changes)
      ON write_time IS NULL OR timezone('UTC', write_time) < midnight
    QUALIFY row_number() OVER (
        PARTITION BY midnight, pk, sk ORDER BY write_time DESC NULLS LAST, export_id DESC) = 1
), earnings AS (
    SELECT midnight, try_cast(o.date_text[:10] AS DATE) AS order_date,
           sum(l.price::DECIMAL(20, 2) * l.quantity) AS total
    FROM states AS o JOIN states AS l USING (midnight, order_id)
    WHERE o.entity_type = 'ORDER' AND l.entity_type = 'ORDER_ITEM'
      AND o.date_text IN (SELECT date_text FROM dated_rows WHERE instant IS NOT NULL)
    GROUP BY ALL
)
SELECT write_date, order_date,
       coalesce(sum(total) FILTER (midnight = write_date), 0)::DECIMAL(31, 2) AS old_total,
       coalesce(sum(total) FILTER (midnight > write_date), 0)::DECIMAL(31, 2) AS new_total
FROM write_dates JOIN earnings ON midnight IN (write_date, write_date + 1)
GROUP BY ALL
HAVING old_total != new_total
