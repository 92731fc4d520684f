WITH RECURSIVE e AS (
  SELECT event_id AS a, id AS b FROM raw_events WHERE event_id IS NOT NULL AND id IS NOT NULL AND event_id <> id
  UNION SELECT id, event_id FROM raw_events WHERE event_id IS NOT NULL AND id IS NOT NULL AND event_id <> id),
r(node, reach) AS (SELECT a, a FROM e UNION SELECT r.node, e.b FROM r JOIN e ON r.reach = e.a)
SELECT node AS key, min(reach) AS group_key, COUNT(DISTINCT reach) AS group_size FROM r GROUP BY node
