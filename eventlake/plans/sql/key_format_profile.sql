WITH k AS (SELECT coalesce(event_id, id) AS k FROM raw_events),
f AS (SELECT k, CASE
    WHEN k IS NULL THEN 'missing'
    WHEN k = '' THEN 'empty'
    WHEN k = '00000000-0000-0000-0000-000000000000' THEN 'sentinel'
    WHEN regexp_matches(k, '^\s') OR regexp_matches(k, '\s$') THEN 'padded'
    WHEN regexp_full_match(k, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') THEN 'uuid_lower'
    WHEN regexp_full_match(k, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
         AND regexp_matches(k, '[A-F]') THEN 'uuid_upper'
    WHEN regexp_full_match(k, '[0-9]+') THEN 'numeric'
    ELSE 'other' END AS key_format FROM k)
SELECT key_format, COUNT(*) AS rows, COUNT(DISTINCT k) AS distinct_keys FROM f GROUP BY 1
