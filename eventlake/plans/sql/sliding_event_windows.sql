WITH b AS (SELECT payload.source AS source,
                  to_timestamp(floor(epoch(ts) / 900) * 900) AS base FROM raw_events WHERE ts IS NOT NULL),
w AS (SELECT source, base - k * INTERVAL 15 MINUTE AS s FROM b, range(4) AS t(k))
SELECT s AS window_start, s + INTERVAL 1 HOUR AS window_end, source, COUNT(*) AS deliveries
FROM w GROUP BY s, source
