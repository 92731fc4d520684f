-- Per field path: the first refresh run whose read files hold it and the
-- number of that run's lines holding it.  Paths are top-level keys and the
-- keys of object values one level down, which is as deep as the landed
-- objects go; a deeper nesting would need more levels here.
WITH f AS (SELECT file_path, arg_min(file_id, (landed_at, file_id)) AS file_id, min(landed_at) AS landed_at
           FROM landing_files WHERE landing_root = 'events' GROUP BY file_path),
a AS (SELECT f.file_id, (SELECT min(started_at) FROM refresh_runs r WHERE r.started_at > f.landed_at) AS started_at
      FROM f),
l AS (SELECT r.run_id, row_number() OVER () AS lid, CASE WHEN json_valid(l.line) THEN l.line END AS js
      FROM landing_lines l JOIN a USING (file_id) JOIN refresh_runs r ON r.started_at = a.started_at
      WHERE NOT regexp_full_match(l.line, '\s*')),
o AS (SELECT run_id, lid, js FROM l WHERE json_type(js) = 'OBJECT'),
top AS (SELECT run_id, lid, js, unnest(json_keys(js)) AS k FROM o),
nested AS (SELECT run_id, lid, k || '.' || unnest(json_keys(json_extract(js, '$."' || k || '"'))) AS k
           FROM top WHERE json_type(js, '$."' || k || '"') = 'OBJECT'),
paths AS (SELECT run_id, lid, k FROM top UNION ALL SELECT run_id, lid, k FROM nested),
per_run AS (SELECT k, run_id, COUNT(DISTINCT lid) AS n FROM paths GROUP BY k, run_id)
SELECT k AS field_path, min(run_id) AS first_run_id, arg_min(n, run_id) AS lines_in_first_run
FROM per_run GROUP BY k
