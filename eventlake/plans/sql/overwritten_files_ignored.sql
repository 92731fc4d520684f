WITH nb AS (SELECT file_id, COUNT(*) AS n FROM landing_lines WHERE NOT regexp_full_match(line, '\s*') GROUP BY 1),
f AS (SELECT file_id, file_path, landed_at, coalesce(n, 0) AS n,
             row_number() OVER (PARTITION BY file_path ORDER BY landed_at, file_id) AS v,
             COUNT(*) OVER (PARTITION BY file_path) AS versions
      FROM landing_files LEFT JOIN nb USING (file_id))
SELECT file_path, versions, max(file_id) FILTER (WHERE v = 1) AS read_file_id,
       list(file_id ORDER BY file_id) FILTER (WHERE v > 1) AS ignored_file_ids,
       CAST(SUM(n) FILTER (WHERE v > 1) AS BIGINT) AS ignored_lines
FROM f WHERE versions >= 2 GROUP BY file_path, versions
