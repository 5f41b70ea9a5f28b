WITH runs AS (
    SELECT *, row_number() OVER (ORDER BY window_end, export_id) AS run_no
    FROM export_windows WHERE table_name = 'CustomerOrder'
), exported AS (
    SELECT run_no, put.*,
           EXISTS (FROM customer_order AS stored WHERE stored.pk = put.pk AND stored.sk = put.sk)
           OR EXISTS (FROM request_puts AS earlier
                      WHERE earlier.pk = put.pk AND earlier.sk = put.sk
                        AND earlier.write_time < window_start) AS existed
    FROM runs JOIN request_puts AS put ON write_time >= window_start AND write_time < window_end
    WHERE entity_type != 'CUSTOMER'
    QUALIFY row_number() OVER (PARTITION BY run_no, pk, sk ORDER BY write_time DESC, write_id DESC) = 1
), seen_orders AS (
    SELECT DISTINCT runs.run_no, order_id, customer_id
    FROM runs JOIN exported ON exported.run_no <= runs.run_no
    WHERE entity_type = 'ORDER' AND date_text[:10] = run_date::VARCHAR
      AND regexp_full_match(date_text[11:], 'T([01]\d|2[0-3])(:[0-5]\d){2}\.\d{3}Z')
), seen_lines AS (
    SELECT DISTINCT runs.run_no, order_id, item_id, item_name, price, quantity
    FROM runs JOIN exported ON exported.run_no <= runs.run_no
    WHERE entity_type = 'ORDER_ITEM'
)
SELECT export_id,
       (SELECT count(*) FROM exported WHERE run_no = runs.run_no AND NOT existed) AS inserts,
       (SELECT count(*) FROM exported WHERE run_no = runs.run_no AND existed) AS updates,
       (SELECT sum(price::DECIMAL(20, 2) * quantity)::DECIMAL(31, 2)
        FROM seen_orders JOIN seen_lines USING (run_no, order_id)
        WHERE run_no = runs.run_no) AS earnings
FROM runs
