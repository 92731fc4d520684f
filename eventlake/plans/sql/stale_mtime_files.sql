SELECT file_id, file_path, modified_at, landed_at,
       (epoch(landed_at) - epoch(modified_at)) / 86400.0 AS age_days
FROM landing_files
WHERE landing_root = 'events' AND (epoch(landed_at) - epoch(modified_at)) / 86400.0 > 7
