-- One row per reading of any type of every JSON-object message, value as text.
WITH msg AS (
    SELECT "partition", "offset", decode(value) AS v FROM sensor_messages
), arr AS (
    SELECT "partition", "offset", v, json_extract(v, '$.sensordatavalues') AS a
    FROM msg WHERE json_valid(v) AND json_type(v) = 'OBJECT' AND json_type(v, '$.sensordatavalues') = 'ARRAY'
), elem AS (
    SELECT "partition", "offset", v, a, unnest(generate_series(0, CAST(json_array_length(a) AS BIGINT) - 1)) AS i FROM arr
), r AS (
    SELECT "partition", "offset", i, v, json_extract(a, '$[' || i || ']') AS e FROM elem
)
SELECT "partition", "offset", CAST(i AS INTEGER) AS reading_index,
       json_extract_string(v, '$.id') AS measurement_id,
       try_strptime(json_extract_string(v, '$.timestamp'), '%Y-%m-%d %H:%M:%S') AS event_time,
       json_extract_string(v, '$.sensor.id') AS sensor_id,
       json_extract_string(e, '$.id') AS reading_id,
       json_extract_string(e, '$.value') AS value,
       json_extract_string(e, '$.value_type') AS value_type
FROM r
