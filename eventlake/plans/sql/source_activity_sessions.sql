WITH r AS (SELECT payload.source AS source, ts FROM raw_events
           WHERE ts IS NOT NULL AND payload IS NOT NULL AND payload.source IS NOT NULL),
m AS (SELECT source, ts, max(ts) OVER (PARTITION BY source ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM r),
s AS (SELECT source, ts, SUM(CASE WHEN prev IS NULL OR ts >= prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
             OVER (PARTITION BY source ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM m)
SELECT source, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end, COUNT(*) AS deliveries
FROM s GROUP BY source, sid
