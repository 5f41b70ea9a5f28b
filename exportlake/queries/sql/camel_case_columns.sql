SELECT * RENAME (customer_id AS customerId, date_text AS dateText, entity_type AS entityType,
                 order_id AS orderId, item_id AS itemId, item_name AS itemName)
FROM customer_order
