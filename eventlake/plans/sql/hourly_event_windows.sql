WITH w AS (SELECT date_trunc('hour', timezone('UTC', ts)) AS s FROM raw_events WHERE ts IS NOT NULL)
SELECT timezone('UTC', s) AS window_start, timezone('UTC', s + INTERVAL 1 HOUR) AS window_end, COUNT(*) AS deliveries
FROM w GROUP BY s
