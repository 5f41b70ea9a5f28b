SELECT pk, sk, strftime(timezone('UTC', write_time), '%Y-%m-%dT%H:%M:%S.%gZ') AS time_text,
       strftime(timezone('UTC', write_time), '%Y-%m-%dT00:00:00.000Z') AS day_text
FROM order_changes
