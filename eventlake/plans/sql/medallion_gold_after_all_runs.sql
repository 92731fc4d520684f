WITH f AS (SELECT file_path, arg_min(file_id, (landed_at, file_id)) AS file_id, min(landed_at) AS landed_at
           FROM landing_files WHERE landing_root = 'events' GROUP BY file_path),
a AS (SELECT f.file_id, (SELECT min(started_at) FROM refresh_runs r WHERE r.started_at > f.landed_at) AS started_at
      FROM f),
l AS (SELECT a.started_at, CASE WHEN json_valid(l.line) THEN l.line END AS js FROM landing_lines l JOIN a USING (file_id)
      WHERE a.started_at IS NOT NULL AND NOT regexp_full_match(l.line, '\s*')),
k AS (SELECT started_at,
             CASE WHEN json_type(js) = 'OBJECT' THEN coalesce(
               CASE WHEN json_type(js, '$.event_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
                    THEN json_extract_string(js, '$.event_id') END,
               CASE WHEN json_type(js, '$.id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
                    THEN json_extract_string(js, '$.id') END) END AS k
      FROM l),
silver AS (SELECT k, min(started_at) AS processed_at FROM k WHERE k IS NOT NULL GROUP BY k)
SELECT CAST(timezone('UTC', processed_at) AS DATE) AS event_date, COUNT(*) AS event_count,
       COUNT(DISTINCT k) AS unique_events
FROM silver GROUP BY 1
