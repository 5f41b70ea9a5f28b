WITH sizes AS (
    SELECT split_part(object_key, '/', 1) AS table_name, split_part(object_key, '/', 3) AS export_id,
           count(DISTINCT object_key) AS files, count(*) AS lines, sum(strlen(line)) AS text_bytes
    FROM export_lines
    WHERE regexp_matches(object_key, '^(CustomerOrder|Item)/AWSDynamoDB/[^/]+/data/')
      AND export_id != 'data'
    GROUP BY ALL
), finished AS (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY finish_time DESC, export_id DESC) AS age
    FROM finished_exports
    WHERE export_type = 'FULL_EXPORT' AND table_name IN ('CustomerOrder', 'Item')
)
SELECT table_name, export_id, coalesce(files, 0) AS files, coalesce(lines, 0) AS lines,
       coalesce(text_bytes, 0)::BIGINT AS text_bytes, finish_time,
       CASE WHEN age = 1 THEN 'current' WHEN age > 1 THEN 'superseded' ELSE 'unfinished' END AS status
FROM sizes FULL JOIN finished USING (table_name, export_id)
