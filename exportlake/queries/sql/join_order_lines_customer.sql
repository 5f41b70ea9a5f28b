SELECT order_date, order_id, customer_id, customer_name, email, item_id, item_name, price, quantity,
       amount::DECIMAL(21, 2) AS amount
FROM pairs JOIN shop_customers USING (source, customer_id)
WHERE source = 'snapshot'
