-- Every input record landed with text key and value, ingestion date, and its message's id, time and sensor.
WITH m AS (
    SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS ingested_at, key, value,
           CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS v
    FROM sensor_messages
)
SELECT topic, "partition", "offset", ingested_at, CAST(ingested_at AS DATE) AS ingest_date,
       decode(key) AS key, decode(value) AS value,
       json_extract_string(v, '$.id') AS measurement_id,
       try_strptime(json_extract_string(v, '$.timestamp'), '%Y-%m-%d %H:%M:%S') AS event_time,
       json_extract_string(v, '$.sensor.id') AS sensor_id
FROM m
