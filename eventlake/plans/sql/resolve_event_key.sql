SELECT event_id, id, coalesce(event_id, id) AS event_key FROM raw_events
