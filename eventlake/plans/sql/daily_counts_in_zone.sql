WITH clean AS (
  SELECT coalesce(event_id, id) AS k, min(ingested_at) AS processed_at
  FROM raw_events WHERE coalesce(event_id, id) IS NOT NULL GROUP BY 1)
SELECT CAST(timezone('America/Los_Angeles', processed_at) AS DATE) AS event_date,
       COUNT(*) AS event_count, COUNT(DISTINCT k) AS unique_events
FROM clean GROUP BY 1
