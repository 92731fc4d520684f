WITH t AS (
  SELECT f.file_id, f.file_path, f.landed_at,
         coalesce(string_agg(l.line || CASE WHEN f.line_ending = 'crlf' THEN chr(13) || chr(10) ELSE chr(10) END, ''
                             ORDER BY l.line_number), '') AS bytes
  FROM landing_files f LEFT JOIN landing_lines l USING (file_id)
  GROUP BY f.file_id, f.file_path, f.landed_at),
o AS (SELECT *, first_value(file_id) OVER (PARTITION BY bytes ORDER BY landed_at, file_id) AS original_file_id FROM t)
SELECT file_id, file_path, original_file_id FROM o WHERE file_id <> original_file_id
