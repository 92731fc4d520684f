WITH r AS (SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS d, epoch(ingested_at) - epoch(ts) AS lat
           FROM raw_events WHERE ts IS NOT NULL)
SELECT d AS event_date, COUNT(*) AS rows_with_ts, COUNT(*) FILTER (WHERE lat > 86400) AS late_rows,
       COUNT(*) FILTER (WHERE lat < 0) AS future_rows, max(lat) AS max_lateness_seconds,
       min(lat) AS min_lateness_seconds
FROM r GROUP BY d
