WITH c AS (SELECT payload.source AS source, CAST(timezone('UTC', ingested_at) AS DATE) AS d, COUNT(*) AS n
           FROM raw_events GROUP BY 1, 2),
b AS (SELECT min(CAST(timezone('UTC', ingested_at) AS DATE)) AS lo, max(CAST(timezone('UTC', ingested_at) AS DATE)) AS hi
      FROM raw_events),
s AS (SELECT DISTINCT source FROM c),
grid AS (SELECT s.source, CAST(g.d AS DATE) AS d FROM s, b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(d)),
dense AS (SELECT g.source, g.d, coalesce(c.n, 0) AS n FROM grid g
          LEFT JOIN c ON g.source IS NOT DISTINCT FROM c.source AND g.d = c.d),
w AS (SELECT source, d, n,
             CAST(avg(n) OVER win AS DOUBLE) AS trailing_mean, CAST(stddev_pop(n) OVER win AS DOUBLE) AS trailing_std
      FROM dense WINDOW win AS (PARTITION BY source ORDER BY d ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT source, d AS event_date, n AS deliveries, trailing_mean, trailing_std,
       coalesce(abs(n - trailing_mean) > 3 * trailing_std, false) AS is_anomaly
FROM w WHERE n > 0 OR coalesce(abs(n - trailing_mean) > 3 * trailing_std, false)
