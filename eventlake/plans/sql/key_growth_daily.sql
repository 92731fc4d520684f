WITH r AS (SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS d, coalesce(event_id, id) AS k FROM raw_events),
per_day AS (SELECT d, COUNT(*) AS deliveries, COUNT(DISTINCT k) AS distinct_keys FROM r GROUP BY d),
first_day AS (SELECT k, min(d) AS d FROM r WHERE k IS NOT NULL GROUP BY k),
new AS (SELECT d, COUNT(*) AS new_keys FROM first_day GROUP BY d)
SELECT p.d AS event_date, deliveries, distinct_keys, coalesce(new_keys, 0) AS new_keys,
       SUM(coalesce(new_keys, 0)) OVER (ORDER BY p.d) AS cumulative_keys
FROM per_day p LEFT JOIN new n ON p.d = n.d
