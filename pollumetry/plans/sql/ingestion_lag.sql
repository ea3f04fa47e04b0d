-- Seconds from event time to ingestion per sensor and UTC day of event.
WITH m AS (
    SELECT timezone('UTC', "timestamp") AS ingested_at, decode(value) AS v FROM sensor_messages
), p AS (
    SELECT json_extract_string(v, '$.sensor.id') AS sensor_id,
           try_strptime(json_extract_string(v, '$.timestamp'), '%Y-%m-%d %H:%M:%S') AS event_time,
           ingested_at
    FROM m WHERE json_valid(v) AND json_type(v) = 'OBJECT'
), l AS (
    SELECT sensor_id, CAST(event_time AS DATE) AS day,
           (epoch_us(ingested_at) - epoch_us(event_time)) / 1e6 AS lag_s
    FROM p WHERE event_time IS NOT NULL
)
SELECT sensor_id, day, count(*) AS messages, avg(lag_s) AS mean_lag_s, min(lag_s) AS min_lag_s, max(lag_s) AS max_lag_s
FROM l GROUP BY sensor_id, day
