WITH f AS (SELECT file_path, arg_min(landed_at, (landed_at, file_id)) AS landed_at FROM landing_files
           WHERE landing_root = 'events' GROUP BY file_path),
a AS (SELECT f.file_path, f.landed_at,
             (SELECT min(started_at) FROM refresh_runs r WHERE r.started_at > f.landed_at) AS started_at FROM f),
j AS (SELECT r.run_id, a.started_at, a.landed_at FROM a JOIN refresh_runs r ON r.started_at = a.started_at)
SELECT r.run_id, COUNT(j.landed_at) AS files_read,
       max(epoch(j.started_at) - epoch(j.landed_at)) AS max_wait_seconds,
       avg(epoch(j.started_at) - epoch(j.landed_at)) AS mean_wait_seconds
FROM refresh_runs r LEFT JOIN j ON r.run_id = j.run_id GROUP BY r.run_id
