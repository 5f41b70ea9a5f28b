SELECT order_id, item_id, item_name, price, quantity, customer_id, order_date,
       amount::DECIMAL(21, 2) AS amount
FROM pairs WHERE source = 'snapshot'
