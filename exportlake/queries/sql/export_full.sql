SELECT 'CustomerOrder' AS table_name, * FROM customer_order
UNION ALL BY NAME
SELECT 'Item' AS table_name, item_id AS pk, '' AS sk, * FROM item_catalog
