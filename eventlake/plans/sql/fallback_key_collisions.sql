WITH p AS (SELECT event_id AS event_key, COUNT(*) AS rows_by_event_id FROM raw_events
           WHERE event_id IS NOT NULL GROUP BY 1),
f AS (SELECT id AS event_key, COUNT(*) AS rows_by_fallback FROM raw_events
      WHERE event_id IS NULL AND id IS NOT NULL GROUP BY 1)
SELECT p.event_key, rows_by_event_id, rows_by_fallback FROM p JOIN f ON p.event_key = f.event_key
