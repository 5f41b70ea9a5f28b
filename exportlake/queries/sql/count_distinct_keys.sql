SELECT count(DISTINCT (pk, sk)) AS total_keys FROM order_changes
