SELECT customer_id, name, email FROM customer_order WHERE entity_type = 'CUSTOMER'
