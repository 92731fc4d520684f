-- Leaf field paths with their inferred Spark types over every events line
-- that is one JSON object.  Covers top-level fields, fields of objects one
-- level down, and arrays of scalars, which is the shape of the landed data.
WITH o AS (SELECT row_number() OVER () AS lid, js FROM (
             SELECT CASE WHEN json_valid(l.line) THEN l.line END AS js
             FROM landing_lines l JOIN landing_files f USING (file_id) WHERE f.landing_root = 'events')
           WHERE json_type(js) = 'OBJECT'),
top AS (SELECT k, json_extract(js, '$."' || k || '"') AS v FROM (SELECT js, unnest(json_keys(js)) AS k FROM o)),
nested AS (SELECT t.k || '.' || k2 AS k, json_extract(t.v, '$."' || k2 || '"') AS v
           FROM (SELECT k, v, unnest(json_keys(v)) AS k2 FROM top WHERE json_type(v) = 'OBJECT') t),
allp AS (SELECT k, v FROM top UNION ALL SELECT k, v FROM nested),
kinds AS (SELECT k, list_distinct(list(CASE json_type(v) WHEN 'VARCHAR' THEN 'str' WHEN 'BIGINT' THEN 'int'
                 WHEN 'UBIGINT' THEN 'int' WHEN 'DOUBLE' THEN 'frac' WHEN 'BOOLEAN' THEN 'bool' WHEN 'OBJECT' THEN 'obj'
                 WHEN 'ARRAY' THEN 'arr' END)) AS ks FROM allp GROUP BY k),
elems AS (SELECT k, list_distinct(list(CASE json_type(e) WHEN 'VARCHAR' THEN 'str' WHEN 'BIGINT' THEN 'int'
                 WHEN 'UBIGINT' THEN 'int' WHEN 'DOUBLE' THEN 'frac' WHEN 'BOOLEAN' THEN 'bool' WHEN 'OBJECT' THEN 'obj'
                 WHEN 'ARRAY' THEN 'arr' END)) AS es
          FROM (SELECT k, unnest(json_extract(v, '$[*]')) AS e FROM allp WHERE json_type(v) = 'ARRAY') GROUP BY k),
typed AS (
  SELECT kinds.k,
         CASE WHEN len(ks) = 0 THEN 'string'
              WHEN ks = ['int'] THEN 'bigint'
              WHEN list_sort(ks) IN (['frac'], ['frac', 'int']) THEN 'double'
              WHEN ks = ['bool'] THEN 'boolean'
              WHEN ks = ['obj'] THEN 'struct'
              WHEN ks = ['arr'] THEN 'array<' || CASE
                   WHEN es IS NULL OR len(es) = 0 THEN 'string'
                   WHEN es = ['int'] THEN 'bigint'
                   WHEN list_sort(es) IN (['frac'], ['frac', 'int']) THEN 'double'
                   WHEN es = ['bool'] THEN 'boolean'
                   ELSE 'string' END || '>'
              ELSE 'string' END AS t
  FROM kinds LEFT JOIN elems ON kinds.k = elems.k)
SELECT c.k AS field_path, c.t AS spark_type
FROM typed c LEFT JOIN typed p ON p.k = split_part(c.k, '.', 1) AND c.k LIKE '%.%'
WHERE c.t <> 'struct' AND (c.k NOT LIKE '%.%' OR p.t = 'struct')
