-- Result-topic records with their report JSON parsed; window bounds read as UTC.
WITH rec AS (
    SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS published_at, decode(value) AS v FROM result_records
), obj AS (
    SELECT topic, "partition", "offset", published_at, json_valid(v) AND json_type(v) = 'OBJECT' AS ok,
           CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS v
    FROM rec
)
SELECT
    topic, "partition", "offset", published_at,
    CASE WHEN ok THEN json_extract_string(v, '$.sensor_id') END AS sensor_id,
    CASE WHEN ok THEN json_extract_string(v, '$.pollution_type') END AS pollution_type,
    CASE WHEN ok THEN TRY_CAST(json_extract(v, '$.pollution_level') AS DOUBLE) END AS pollution_level,
    CASE WHEN ok AND json_type(v, '$.window') = 'OBJECT' THEN {
        'start': try_strptime(json_extract_string(v, '$.window.start'), '%Y-%m-%dT%H:%M:%S.%gZ'),
        'end': try_strptime(json_extract_string(v, '$.window.end'), '%Y-%m-%dT%H:%M:%S.%gZ')
    } END AS "window"
FROM obj
