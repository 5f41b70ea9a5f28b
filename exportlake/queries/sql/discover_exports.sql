SELECT *, table_name IN ('CustomerOrder', 'Item') AS known FROM finished_exports
