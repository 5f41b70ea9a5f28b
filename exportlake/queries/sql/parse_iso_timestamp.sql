SELECT pk, sk, date_text, timezone('UTC', instant) AS business_time
FROM dated_rows WHERE source = 'snapshot'
