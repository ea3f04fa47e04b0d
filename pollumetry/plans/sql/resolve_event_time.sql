-- Event time when readable, else ingestion time, and which one was used.
WITH m AS (
    SELECT "partition", "offset", timezone('UTC', "timestamp") AS ingested_at,
           CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS v
    FROM sensor_messages
), t AS (
    SELECT "partition", "offset", ingested_at,
           try_strptime(json_extract_string(v, '$.timestamp'), '%Y-%m-%d %H:%M:%S') AS event_time
    FROM m
)
SELECT "partition", "offset",
       coalesce(event_time, ingested_at, CAST(now() AS TIMESTAMP)) AS resolved_time,
       CASE WHEN event_time IS NOT NULL THEN 'event' WHEN ingested_at IS NOT NULL THEN 'ingestion' ELSE 'processing' END AS time_source
FROM t
