SELECT count(COLUMNS(*)) FROM customer_order
