SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS event_date, payload.source AS source,
       COUNT(payload.value) AS value_rows, SUM(payload.value) AS sum_value, MIN(payload.value) AS min_value,
       MAX(payload.value) AS max_value, CAST(AVG(payload.value) AS DOUBLE) AS avg_value
FROM raw_events GROUP BY 1, 2
