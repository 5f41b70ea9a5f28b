SELECT * FROM customer_order ANTI JOIN request_puts USING (pk, sk)
UNION ALL
SELECT * EXCLUDE (write_time, write_id) FROM request_puts
QUALIFY row_number() OVER (PARTITION BY pk, sk ORDER BY write_time DESC, write_id DESC) = 1
