-- P1/P2 readings above twice the mean of up to 10 preceding finite readings of the same sensor and type.
WITH msg AS (
    SELECT "partition", "offset", decode(value) AS v FROM sensor_messages
), arr AS (
    SELECT "partition", "offset", v, json_extract(v, '$.sensordatavalues') AS a
    FROM msg WHERE json_valid(v) AND json_type(v) = 'OBJECT' AND json_type(v, '$.sensordatavalues') = 'ARRAY'
), elem AS (
    SELECT "partition", "offset", v, a, unnest(generate_series(0, CAST(json_array_length(a) AS BIGINT) - 1)) AS i FROM arr
), r AS (
    SELECT "partition", "offset", CAST(i AS INTEGER) AS reading_index,
           json_extract_string(v, '$.sensor.id') AS sensor_id,
           try_strptime(json_extract_string(v, '$.timestamp'), '%Y-%m-%d %H:%M:%S') AS event_time,
           json_extract_string(json_extract(a, '$[' || i || ']'), '$.value_type') AS pollution_type,
           json_extract_string(json_extract(a, '$[' || i || ']'), '$.value') AS val
    FROM elem
), lv AS (
    SELECT *, CASE WHEN regexp_matches(val, '^\s*[-+]?((\d+\.?\d*|\.\d+)([eE][-+]?\d+)?|(?i:nan|inf|infinity))\s*$')
                   THEN CAST(TRY_CAST(trim(val) AS FLOAT) AS DOUBLE) END AS level
    FROM r WHERE pollution_type IN ('P1', 'P2')
), fin AS (
    SELECT * FROM lv WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL
      AND level IS NOT NULL AND NOT isnan(level) AND NOT isinf(level)
), scored AS (
    SELECT *, avg(level) OVER (PARTITION BY sensor_id, pollution_type
                               ORDER BY event_time, "partition", "offset", reading_index
                               ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS recent_mean
    FROM fin
)
SELECT "partition", "offset", reading_index, sensor_id, pollution_type, event_time, level, recent_mean
FROM scored WHERE recent_mean IS NOT NULL AND level > 2 * recent_mean
