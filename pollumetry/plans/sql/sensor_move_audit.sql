-- Per sensor: messages sent while unregistered, or from a location id other than the registration valid at their event time.
WITH m AS (
    SELECT CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS v
    FROM sensor_messages
), places AS (
    SELECT json_extract_string(v, '$.sensor.id') AS sensor_id,
           try_strptime(json_extract_string(v, '$.timestamp'), '%Y-%m-%d %H:%M:%S') AS event_time,
           CASE WHEN json_type(v, '$.location.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$.location.id') AS INTEGER) END AS location_id,
           row_number() OVER () AS rid
    FROM m
), reg AS (
    SELECT DISTINCT CAST(sensor_id AS VARCHAR) AS sid, timezone('UTC', registered_at) AS ra, location_id AS reg_location_id
    FROM sensor_registry
), matched AS (
    SELECT p.*, r.reg_location_id, r.sid
    FROM places p LEFT JOIN reg r ON r.sid = p.sensor_id AND r.ra <= p.event_time
    WHERE p.sensor_id IS NOT NULL AND p.event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY p.rid ORDER BY r.ra DESC NULLS LAST) = 1
)
SELECT sensor_id, count(*) AS messages,
       sum(CASE WHEN sid IS NULL THEN 1 ELSE 0 END) AS unregistered_messages,
       sum(CASE WHEN sid IS NOT NULL AND location_id IS DISTINCT FROM reg_location_id THEN 1 ELSE 0 END) AS location_mismatches,
       min(CASE WHEN sid IS NOT NULL AND location_id IS DISTINCT FROM reg_location_id THEN event_time END) AS first_mismatch_at,
       count(DISTINCT location_id) AS message_locations
FROM matched GROUP BY sensor_id
