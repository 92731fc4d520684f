SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS event_date, COUNT(*) AS rows,
       COUNT(event_id) AS event_id_filled, COUNT(id) AS id_filled, COUNT(payload) AS payload_filled,
       COUNT(payload.source) AS source_filled, COUNT(payload.value) AS value_filled, COUNT(payload.x) AS x_filled,
       COUNT(ts) AS ts_filled, COUNT(_rescued_data) AS rescued
FROM raw_events GROUP BY 1
