WITH RECURSIVE emails AS (
    SELECT DISTINCT customer_id,
           nullif(translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
               AS email
    FROM (SELECT * FROM customer_order
          UNION ALL BY NAME SELECT new_image.* FROM order_changes
          UNION ALL BY NAME SELECT old_image.* FROM order_changes)
    WHERE entity_type = 'CUSTOMER' AND customer_id IS NOT NULL
), reached AS (
    SELECT customer_id, customer_id AS other_id FROM emails
    UNION
    SELECT reached.customer_id, b.customer_id
    FROM reached JOIN emails AS a ON a.customer_id = other_id JOIN emails AS b USING (email)
)
SELECT customer_id, min(other_id) AS group_id, count(*) AS group_size FROM reached GROUP BY customer_id
