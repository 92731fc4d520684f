SELECT coalesce(event_id, id) AS event_key, COUNT(*) AS deliveries, COUNT(DISTINCT ingested_at) AS batches,
       COUNT(DISTINCT coalesce(to_json(payload), 'null')) AS distinct_payloads,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM raw_events WHERE coalesce(event_id, id) IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 2
