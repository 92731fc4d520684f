WITH f AS (SELECT file_path, arg_min(file_id, (landed_at, file_id)) AS file_id, min(landed_at) AS landed_at
           FROM landing_files WHERE landing_root = 'events' GROUP BY file_path),
a AS (SELECT f.file_id, (SELECT min(started_at) FROM refresh_runs r WHERE r.started_at > f.landed_at) AS started_at
      FROM f),
l AS (SELECT a.started_at, CASE WHEN json_valid(l.line) THEN l.line END AS js FROM landing_lines l JOIN a USING (file_id)
      WHERE a.started_at IS NOT NULL AND NOT regexp_full_match(l.line, '\s*')),
k AS (SELECT r.run_id,
             CASE WHEN json_type(js) = 'OBJECT' THEN coalesce(
               CASE WHEN json_type(js, '$.event_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
                    THEN json_extract_string(js, '$.event_id') END,
               CASE WHEN json_type(js, '$.id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
                    THEN json_extract_string(js, '$.id') END) END AS k
      FROM l JOIN refresh_runs r ON r.started_at = l.started_at),
per_run AS (SELECT run_id, COUNT(*) AS bronze_rows, COUNT(*) FILTER (WHERE k IS NULL) AS keyless_rows FROM k GROUP BY 1),
firsts AS (SELECT k, min(run_id) AS run_id FROM k WHERE k IS NOT NULL GROUP BY k),
new AS (SELECT run_id, COUNT(*) AS new_keys FROM firsts GROUP BY 1)
SELECT r.run_id, coalesce(bronze_rows, 0) AS bronze_rows, coalesce(keyless_rows, 0) AS keyless_rows,
       coalesce(new_keys, 0) AS new_keys,
       coalesce(bronze_rows, 0) - coalesce(keyless_rows, 0) - coalesce(new_keys, 0) AS repeat_rows
FROM refresh_runs r LEFT JOIN per_run p ON r.run_id = p.run_id LEFT JOIN new n ON r.run_id = n.run_id
