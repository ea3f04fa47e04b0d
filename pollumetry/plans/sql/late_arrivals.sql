-- Records whose event time is more than 5 minutes older than the newest event time of all earlier records.
WITH m AS (
    SELECT "partition", "offset", timezone('UTC', "timestamp") AS ingested_at,
           CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS v
    FROM sensor_messages
), p AS (
    SELECT "partition", "offset", ingested_at,
           json_extract_string(v, '$.sensor.id') AS sensor_id,
           try_strptime(json_extract_string(v, '$.timestamp'), '%Y-%m-%d %H:%M:%S') AS event_time
    FROM m
), marked AS (
    SELECT *, epoch_us(max(event_time) OVER (ORDER BY ingested_at, "partition", "offset"
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - 300000000 AS mark_us
    FROM p
)
SELECT "partition", "offset", sensor_id, event_time, ingested_at,
       CAST((mark_us - epoch_us(event_time)) // 1000000 AS BIGINT) AS behind_s
FROM marked WHERE event_time IS NOT NULL AND epoch_us(event_time) < mark_us
