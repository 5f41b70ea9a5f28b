SELECT timezone('UTC', date_trunc('hour', timezone('UTC', write_time))) AS hour_start,
       if(tag IN ('CUSTOMER', 'ORDER', 'ORDER_ITEM'), tag, 'OTHER') AS entity,
       CASE WHEN old_image IS NULL THEN 'insert' WHEN new_image IS NULL THEN 'delete'
            ELSE 'update' END AS kind,
       count(DISTINCT (pk, sk, write_time)) AS writes
FROM (SELECT *, (coalesce(new_image, old_image)).entity_type AS tag FROM order_changes)
WHERE old_image IS NOT NULL OR new_image IS NOT NULL
GROUP BY ALL
