SELECT DISTINCT * FROM raw_events
