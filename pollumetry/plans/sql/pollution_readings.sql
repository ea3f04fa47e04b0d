-- P1/P2 readings of every JSON-object message, level as float widened to double.
WITH msg AS (
    SELECT "partition", "offset", decode(value) AS v FROM sensor_messages
), obj AS (
    SELECT * FROM msg WHERE json_valid(v) AND json_type(v) = 'OBJECT'
), arr AS (
    SELECT "partition", "offset", v, json_extract(v, '$.sensordatavalues') AS a
    FROM obj WHERE json_type(v, '$.sensordatavalues') = 'ARRAY'
), elem AS (
    SELECT "partition", "offset", v, a, unnest(generate_series(0, CAST(json_array_length(a) AS BIGINT) - 1)) AS i FROM arr
), r AS (
    SELECT "partition", "offset", i, v, json_extract(a, '$[' || i || ']') AS e FROM elem
)
SELECT
    "partition",
    "offset",
    CAST(i AS INTEGER) AS reading_index,
    json_extract_string(v, '$.id') AS measurement_id,
    try_strptime(json_extract_string(v, '$.timestamp'), '%Y-%m-%d %H:%M:%S') AS event_time,
    json_extract_string(v, '$.sensor.id') AS sensor_id,
    json_extract_string(e, '$.id') AS reading_id,
    json_extract_string(e, '$.value_type') AS pollution_type,
    CASE WHEN regexp_matches(json_extract_string(e, '$.value'), '^\s*[-+]?((\d+\.?\d*|\.\d+)([eE][-+]?\d+)?|(?i:nan|inf|infinity))\s*$')
         THEN CAST(TRY_CAST(trim(json_extract_string(e, '$.value')) AS FLOAT) AS DOUBLE) END AS level
FROM r
WHERE json_extract_string(e, '$.value_type') IN ('P1', 'P2')
