SELECT nullif(COLUMNS(* EXCLUDE (price, quantity)), ''), price, quantity FROM customer_order
