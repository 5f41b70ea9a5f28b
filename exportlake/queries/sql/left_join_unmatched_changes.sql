WITH keyed AS (
    SELECT if(old_image IS NULL, NULL, item_id) AS old_id, if(new_image IS NULL, NULL, item_id) AS new_id,
           new_image
    FROM item_changes
)
SELECT new_id AS item_id, new_image.*
FROM keyed
LEFT JOIN (SELECT DISTINCT old_id AS known_id FROM keyed WHERE old_id IS NOT NULL) ON old_id = new_id
WHERE new_id IS NOT NULL AND known_id IS NULL
