SELECT pk, sk, write_time, timezone('UTC', write_time)::DATE AS write_date FROM order_changes
