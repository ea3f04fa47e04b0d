-- Seconds from the newest contributing event, and from its ingestion, to each published report record.
WITH res AS (
    SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS published_at,
           json_extract_string(decode(value), '$.sensor_id') AS sensor_id,
           json_extract_string(decode(value), '$.pollution_type') AS pollution_type,
           try_strptime(json_extract_string(decode(value), '$.window.start'), '%Y-%m-%dT%H:%M:%S.%gZ') AS ws,
           try_strptime(json_extract_string(decode(value), '$.window.end'), '%Y-%m-%dT%H:%M:%S.%gZ') AS we
    FROM result_records
    WHERE topic = 'report' AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
), msg AS (
    SELECT timezone('UTC', "timestamp") AS ingested_at, decode(value) AS v FROM sensor_messages
), arr AS (
    SELECT ingested_at, v, json_extract(v, '$.sensordatavalues') AS a
    FROM msg WHERE json_valid(v) AND json_type(v) = 'OBJECT' AND json_type(v, '$.sensordatavalues') = 'ARRAY'
), rd AS (
    SELECT ingested_at,
           json_extract_string(v, '$.sensor.id') AS sensor_id,
           try_strptime(json_extract_string(v, '$.timestamp'), '%Y-%m-%d %H:%M:%S') AS event_time,
           json_extract_string(json_extract(a, '$[' || i || ']'), '$.value_type') AS pollution_type
    FROM (SELECT *, unnest(generate_series(0, CAST(json_array_length(a) AS BIGINT) - 1)) AS i FROM arr)
)
SELECT r.topic, r."partition", r."offset", r.sensor_id,
       (epoch_us(r.published_at) - epoch_us(max(d.event_time))) / 1e6 AS event_latency_s,
       (epoch_us(r.published_at) - epoch_us(max(d.ingested_at))) / 1e6 AS ingestion_latency_s
FROM res r JOIN rd d
  ON d.sensor_id = r.sensor_id AND d.pollution_type = r.pollution_type
 AND d.event_time >= r.ws AND d.event_time < r.we
WHERE r.sensor_id IS NOT NULL AND r.ws IS NOT NULL AND r.we IS NOT NULL
  AND d.pollution_type IN ('P1', 'P2') AND d.event_time IS NOT NULL
GROUP BY r.topic, r."partition", r."offset", r.sensor_id, r.published_at
