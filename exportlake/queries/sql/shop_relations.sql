-- Relations that the statements in this folder share. `source` is `snapshot` for the base snapshot,
-- `log` for the distinct versions in the change log, and `current` for both merged.
WITH latest_order_changes AS (
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY pk, sk ORDER BY write_time DESC, export_id DESC) = 1
), current_rows AS (
    SELECT *, NULL::TIMESTAMPTZ AS changed_at
    FROM customer_order ANTI JOIN order_changes USING (pk, sk)
    UNION ALL
    SELECT pk, sk, new_image.*, write_time FROM latest_order_changes WHERE new_image IS NOT NULL
), latest_item_changes AS (
    SELECT * FROM item_changes
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY write_time DESC, export_id DESC) = 1
), current_items AS (
    SELECT item_id, category, name, price FROM item_catalog ANTI JOIN item_changes USING (item_id)
    UNION ALL
    SELECT item_id, new_image.* FROM latest_item_changes WHERE new_image IS NOT NULL
), dated_rows AS (
    SELECT *,
           CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}\.\d{3}Z')
                 AND date_text NOT LIKE '0000%'
                THEN try_cast(date_text AS TIMESTAMP) END AS instant
    FROM (SELECT 'snapshot' AS source, * FROM customer_order
          UNION ALL SELECT 'log', pk, sk, new_image.* FROM order_changes
          UNION ALL SELECT 'current', * EXCLUDE (changed_at) FROM current_rows)
), shop_customers AS (
    SELECT DISTINCT source, if(source = 'log', NULL, [pk, sk]) AS customer_key, customer_id,
           name AS customer_name, email
    FROM dated_rows WHERE entity_type = 'CUSTOMER'
), shop_orders AS (
    SELECT DISTINCT source, if(source = 'log', NULL, [pk, sk]) AS order_key, order_id, customer_id,
           instant::DATE AS order_date
    FROM dated_rows WHERE entity_type = 'ORDER' AND instant IS NOT NULL
), shop_lines AS (
    SELECT DISTINCT source, if(source = 'log', NULL, [pk, sk]) AS line_key, order_id, item_id,
           item_name, price, quantity, price::DECIMAL(20, 2) * quantity AS amount,
           {'item_id': item_id, 'item_name': item_name,
            'quantity': try_cast(quantity AS INTEGER), 'price': price::DOUBLE} AS line
    FROM dated_rows WHERE entity_type = 'ORDER_ITEM'
), pairs AS (
    SELECT * FROM shop_orders JOIN shop_lines USING (source, order_id)
), day_totals AS (
    SELECT source, order_date, sum(amount)::DECIMAL(31, 2) AS total FROM pairs GROUP BY ALL
), order_totals AS (
    SELECT source, order_date, order_id, customer_id, customer_name,
           sum(amount)::DECIMAL(31, 2) AS total,
           list(line ORDER BY item_id NULLS FIRST, item_name NULLS FIRST,
                line.quantity NULLS FIRST, price NULLS FIRST) AS items
    FROM pairs JOIN shop_customers USING (source, customer_id)
    GROUP BY ALL
), top_orders AS (
    SELECT * FROM order_totals
    QUALIFY row_number() OVER (
        PARTITION BY source, order_date
        ORDER BY total DESC NULLS LAST, order_id, customer_id, customer_name NULLS FIRST) = 1
), basket_items AS (
    SELECT DISTINCT order_id, item_id FROM customer_order
    WHERE entity_type = 'ORDER_ITEM' AND order_id IS NOT NULL AND item_id IS NOT NULL
), valid_writes AS (
    SELECT DISTINCT * FROM item_writes WHERE op IN ('put', 'update', 'delete') AND item_id != ''
), valid_requests AS (
    SELECT * FROM order_requests
    WHERE order_id != '' AND customer_id != ''
      AND len(order_items) = list_unique([nullif(item.item_id, '') FOR item IN order_items])
), request_puts AS (
    SELECT pk, sk, customer_id, date_text, entity_type, order_id, email, name, item_id, item_name,
           price, quantity, request_time AS write_time, request_id AS write_id
    FROM (SELECT 'CUSTOMER#' || customer_id AS pk, pk AS sk, 'CUSTOMER' AS entity_type,
                 * EXCLUDE (order_id, order_items)
          FROM valid_requests
          UNION ALL BY NAME
          SELECT 'CUSTOMER#' || customer_id AS pk, 'ORDER#' || order_id AS sk,
                 'ORDER' AS entity_type, * EXCLUDE (name, email, order_items)
          FROM valid_requests
          UNION ALL BY NAME
          SELECT 'ORDER#' || order_id AS pk, 'ORDER_ITEM#' || item.item_id AS sk,
                 'ORDER_ITEM' AS entity_type, request_id, request_time, order_id, date_text, item.*
          FROM (SELECT *, unnest(order_items) AS item FROM valid_requests))
), export_windows AS (
    SELECT export_id, table_name, timezone('UTC', run_time)::DATE AS run_date,
           greatest(timezone('UTC', run_date::TIMESTAMP), earliest_restorable) AS window_start,
           run_time AS window_end
    FROM export_runs WHERE export_type = 'INCREMENTAL_EXPORT'
), item_windows AS (
    SELECT false AS gapless, export_id, window_start, window_end
    FROM export_windows WHERE table_name = 'Item'
    UNION ALL
    SELECT true, export_id,
           greatest(lag(run_time, 1, window_start) OVER (ORDER BY run_time, export_id), earliest_restorable),
           window_end
    FROM export_windows JOIN export_runs USING (export_id, table_name) WHERE table_name = 'Item'
), item_states AS (
    SELECT item_id, write_time,
           if(op = 'delete', NULL, {'category': category, 'name': name, 'price': price}) AS image
    FROM valid_writes
    QUALIFY row_number() OVER (PARTITION BY item_id, write_time ORDER BY write_id DESC) = 1
    UNION ALL
    SELECT item_id, '-infinity'::TIMESTAMPTZ, {'category': category, 'name': name, 'price': price}
    FROM item_catalog
), written_items AS (
    SELECT gapless, export_id, item_id, window_start, max(write_time) AS write_time
    FROM item_windows JOIN valid_writes ON write_time >= window_start AND write_time < window_end
    GROUP BY ALL
), net_item_changes AS (
    SELECT gapless, export_id, written.item_id, written.write_time,
           CASE WHEN later.image IS NULL THEN 'delete' WHEN earlier.image IS NULL THEN 'insert'
                ELSE 'update' END AS kind,
           earlier.image.category AS old_category, earlier.image.name AS old_name,
           earlier.image.price AS old_price, later.image.category AS new_category,
           later.image.name AS new_name, later.image.price AS new_price
    FROM written_items AS written
    JOIN item_states AS later ON later.item_id = written.item_id AND later.write_time = written.write_time
    ASOF LEFT JOIN item_states AS earlier
      ON earlier.item_id = written.item_id AND window_start > earlier.write_time
    WHERE earlier.image IS NOT NULL OR later.image IS NOT NULL
), finished_exports AS (
    SELECT export_type, split_part(object_key, '/', 1) AS table_name,
           split_part(object_key, '/', 3) AS export_id, min(event_time) AS finish_time,
           count(*) AS notices
    FROM bucket_events
    WHERE regexp_matches(object_key, '^[^/]+/AWSDynamoDB/[^/]+/')
      AND ends_with(object_key, 'manifest-files.json')
    GROUP BY ALL
)
