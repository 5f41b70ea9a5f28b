SELECT item_id, category,
       CASE WHEN category IN ('Electronics', 'Clothing', 'Books')
            THEN if(left(item_id, 1) IN ('0', '1', '2', '3'), 'test', 'train')
            ELSE 'unlabelled' END AS role
FROM item_catalog
