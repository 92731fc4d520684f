WITH c AS (SELECT coalesce(event_id, id) AS event_key, COUNT(*) AS deliveries
           FROM raw_events WHERE coalesce(event_id, id) IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY deliveries DESC, event_key) AS INTEGER) AS rank, event_key, deliveries
FROM c ORDER BY deliveries DESC, event_key LIMIT 20
