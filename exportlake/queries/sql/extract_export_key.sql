SELECT object_key,
       nullif(regexp_extract(object_key, '^([^/]+)/AWSDynamoDB/[^/]+/', 1), '') AS table_name,
       nullif(regexp_extract(object_key, '^[^/]+/AWSDynamoDB/([^/]+)/', 1), '') AS export_id,
       count(*) AS lines
FROM export_lines
GROUP BY object_key
