SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS event_date, payload.source AS source,
       COUNT(*) AS deliveries, COUNT(DISTINCT coalesce(event_id, id)) AS distinct_keys
FROM raw_events GROUP BY 1, 2
