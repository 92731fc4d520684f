SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS event_date, COUNT(*) AS event_count
FROM raw_events GROUP BY 1
