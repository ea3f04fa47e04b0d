-- Gaps longer than 30 minutes between a sensor's consecutive distinct event times, and trailing silences.
WITH m AS (
    SELECT decode(value) AS v FROM sensor_messages
), t AS (
    SELECT DISTINCT json_extract_string(v, '$.sensor.id') AS sensor_id,
           try_strptime(json_extract_string(v, '$.timestamp'), '%Y-%m-%d %H:%M:%S') AS event_time
    FROM m WHERE json_valid(v) AND json_type(v) = 'OBJECT'
), ok AS (
    SELECT * FROM t WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL
), pairs AS (
    SELECT sensor_id, lag(event_time) OVER (PARTITION BY sensor_id ORDER BY event_time) AS silent_from, event_time AS silent_until
    FROM ok
), last_t AS (
    SELECT sensor_id, max(event_time) AS silent_from FROM ok GROUP BY sensor_id
), end_t AS (
    SELECT max(event_time) AS e FROM ok
)
SELECT sensor_id, silent_from, silent_until, CAST((epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS BIGINT) AS gap_s
FROM pairs WHERE silent_from IS NOT NULL AND epoch_us(silent_until) - epoch_us(silent_from) > 1800000000
UNION ALL
SELECT sensor_id, silent_from, NULL::TIMESTAMP, CAST((epoch_us(e) - epoch_us(silent_from)) // 1000000 AS BIGINT)
FROM last_t, end_t WHERE epoch_us(e) - epoch_us(silent_from) > 1800000000
