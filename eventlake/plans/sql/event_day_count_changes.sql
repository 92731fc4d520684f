WITH dated AS (SELECT coalesce(event_id, id) AS k, ingested_at, ts FROM raw_events WHERE coalesce(event_id, id) IS NOT NULL AND ts IS NOT NULL),
firsts AS (SELECT k, min(ingested_at) AS ingested_at FROM dated GROUP BY k),
days AS (SELECT k, ingested_at, CAST(timezone('UTC', min(ts)) AS DATE) AS event_date FROM dated JOIN firsts USING (k, ingested_at) GROUP BY ALL),
added AS (SELECT ingested_at AS loaded_at, event_date, count(*) AS n FROM days GROUP BY ALL),
totals AS (SELECT *, CAST(sum(n) OVER (PARTITION BY event_date ORDER BY loaded_at) AS BIGINT) AS events_after FROM added)
SELECT loaded_at, event_date, events_after - n AS events_before, events_after FROM totals
