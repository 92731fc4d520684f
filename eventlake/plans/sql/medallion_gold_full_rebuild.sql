WITH f AS (SELECT file_path, arg_min(file_id, (landed_at, file_id)) AS file_id, min(landed_at) AS landed_at
           FROM landing_files WHERE landing_root = 'events' GROUP BY file_path),
r AS (SELECT max(started_at) AS rebuilt_at FROM refresh_runs),
l AS (SELECT CASE WHEN json_valid(l.line) THEN l.line END AS js FROM landing_lines l JOIN f USING (file_id), r
      WHERE f.landed_at < r.rebuilt_at AND NOT regexp_full_match(l.line, '\s*')),
k AS (SELECT CASE WHEN json_type(js) = 'OBJECT' THEN coalesce(
               CASE WHEN json_type(js, '$.event_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
                    THEN json_extract_string(js, '$.event_id') END,
               CASE WHEN json_type(js, '$.id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
                    THEN json_extract_string(js, '$.id') END) END AS k
      FROM l)
SELECT CAST(timezone('UTC', (SELECT rebuilt_at FROM r)) AS DATE) AS event_date, COUNT(DISTINCT k) AS event_count,
       COUNT(DISTINCT k) AS unique_events
FROM k WHERE k IS NOT NULL
