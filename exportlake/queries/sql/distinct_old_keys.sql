SELECT pk, sk, bool_or(new_image IS NOT NULL) AS updated, bool_or(new_image IS NULL) AS deleted,
       max(write_time) AS last_time
FROM order_changes WHERE old_image IS NOT NULL
GROUP BY pk, sk
