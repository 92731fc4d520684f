-- One row per (raw row, enabled rule): whether the row passes.  Silver rules
-- see event_id replaced by the resolved key; a null result fails.
WITH r AS (SELECT row_number() OVER () AS rid, *, coalesce(event_id, id) AS resolved FROM raw_events),
checks AS (
  SELECT rid, 'valid_json' AS rule_name, coalesce(_rescued_data IS NULL, false) AS ok FROM r
  UNION ALL SELECT rid, 'event_id_not_null', coalesce(resolved IS NOT NULL, false) FROM r
  UNION ALL SELECT rid, 'payload_present', coalesce(payload IS NOT NULL, false) FROM r
  UNION ALL SELECT rid, 'source_named', coalesce(length(trim(payload.source)) > 0, false) FROM r
  UNION ALL SELECT rid, 'x_in_range', coalesce(payload.x BETWEEN 0 AND 99, false) FROM r
  UNION ALL SELECT rid, 'value_not_negative', coalesce(payload.value >= 0, false) FROM r
  UNION ALL SELECT rid, 'not_from_future', coalesce(ts IS NULL OR ts <= ingested_at + INTERVAL 10 MINUTE, false) FROM r
  UNION ALL SELECT rid, 'key_not_blank', coalesce(length(trim(resolved)) > 0, false) FROM r
  UNION ALL SELECT rid, 'no_sentinel_key', coalesce(resolved <> '00000000-0000-0000-0000-000000000000', false) FROM r
  UNION ALL SELECT rid, 'value_below_cap', coalesce(payload.value < 1000000000, false) FROM r)
SELECT r.*, q.rule_name, q.layer, q.action, c.ok
FROM checks c JOIN r USING (rid) JOIN quality_rules q ON q.rule_name = c.rule_name AND q.enabled
