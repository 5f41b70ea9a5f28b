WITH considered AS (
    SELECT upto.export_id AS upto, change.*,
           row_number() OVER (PARTITION BY upto.export_id, item_id ORDER BY change.export_id DESC) AS age
    FROM (SELECT DISTINCT export_id FROM item_changes) AS upto
    JOIN item_changes AS change ON change.export_id <= upto.export_id
)
SELECT upto AS export_id,
       count(DISTINCT item_id) FILTER (new_image IS NOT NULL AND old_image IS NULL) AS reported_items,
       count(new_image) FILTER (age = 1) + (SELECT count(*) FROM item_catalog)
           - count(*) FILTER (age = 1 AND item_id IN (SELECT item_id FROM item_catalog)) AS live_items
FROM considered
GROUP BY upto
