SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS event_date,
       COUNT(DISTINCT coalesce(event_id, id)) AS unique_events
FROM raw_events GROUP BY 1
