SELECT pk, sk, new_image.order_id, export_id, try_cast(new_image.date_text[:10] AS DATE) AS order_date,
       timezone('UTC', run_time)::DATE AS export_date, (export_date - order_date)::INTEGER AS days_late
FROM (SELECT * FROM order_changes JOIN export_runs USING (export_id)
      QUALIFY row_number() OVER (PARTITION BY pk, sk ORDER BY run_time, export_id) = 1)
WHERE old_image IS NULL AND new_image.entity_type = 'ORDER' AND days_late > 0
  AND new_image.date_text IN (SELECT date_text FROM dated_rows WHERE instant IS NOT NULL)
