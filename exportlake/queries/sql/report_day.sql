SELECT export_id, timezone('UTC', run_time)::DATE AS report_day, count(*) AS orders,
       count(*) FILTER (new_image.date_text[:10] = timezone('UTC', run_time)::DATE::VARCHAR)
           AS orders_of_the_day
FROM order_changes JOIN export_runs USING (export_id)
WHERE new_image.entity_type = 'ORDER'
  AND new_image.date_text IN (SELECT date_text FROM dated_rows WHERE instant IS NOT NULL)
GROUP BY ALL
