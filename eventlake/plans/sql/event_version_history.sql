WITH v AS (SELECT DISTINCT coalesce(event_id, id) AS event_key, ingested_at, payload
           FROM raw_events WHERE coalesce(event_id, id) IS NOT NULL),
t AS (SELECT event_key, ingested_at, lead(ingested_at) OVER (PARTITION BY event_key ORDER BY ingested_at) AS valid_to
      FROM (SELECT DISTINCT event_key, ingested_at FROM v))
SELECT v.event_key, v.payload, v.ingested_at AS valid_from, t.valid_to, t.valid_to IS NULL AS is_current
FROM v JOIN t USING (event_key, ingested_at)
