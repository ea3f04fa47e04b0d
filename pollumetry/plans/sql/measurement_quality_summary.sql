-- Records per sensor key, UTC ingestion day and validation status, with their share of the sensor's day.
WITH statuses AS (
WITH m AS (
    SELECT "partition", "offset", key, "timestamp",
           CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS v
    FROM sensor_messages
), arr AS (
    SELECT "partition", "offset", json_extract(v, '$.sensordatavalues') AS a
    FROM m WHERE json_type(v, '$.sensordatavalues') = 'ARRAY'
), elem AS (
    SELECT "partition", "offset", json_extract(a, '$[' || i || ']') AS e
    FROM (SELECT *, unnest(generate_series(0, CAST(json_array_length(a) AS BIGINT) - 1)) AS i FROM arr)
), per_record AS (
    SELECT "partition", "offset",
           bool_or(coalesce(json_type(e), 'NULL') <> 'OBJECT'
                   OR coalesce(json_type(e, '$.id'), 'NULL') = 'NULL'
                   OR coalesce(json_type(e, '$.value'), 'NULL') = 'NULL'
                   OR coalesce(json_type(e, '$.value_type'), 'NULL') = 'NULL') AS element_missing,
           bool_or(NOT coalesce(regexp_full_match(json_extract_string(e, '$.value'), '\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*')
                                AND isfinite(TRY_CAST(trim(json_extract_string(e, '$.value')) AS DOUBLE)), false)) AS element_bad
    FROM elem GROUP BY "partition", "offset"
), checked AS (
    SELECT m."partition", m."offset", m.key, m."timestamp", m.v,
           coalesce(json_type(v, '$.id'), 'NULL') = 'NULL'
           OR coalesce(json_type(v, '$.timestamp'), 'NULL') = 'NULL'
           OR coalesce(json_type(v, '$.location'), 'NULL') <> 'OBJECT'
           OR coalesce(json_type(v, '$.location.id'), 'NULL') = 'NULL'
           OR coalesce(json_type(v, '$.sensor'), 'NULL') <> 'OBJECT'
           OR coalesce(json_type(v, '$.sensor.id'), 'NULL') = 'NULL'
           OR coalesce(json_type(v, '$.sensordatavalues'), 'NULL') <> 'ARRAY'
           OR coalesce(json_array_length(v, '$.sensordatavalues'), 0) = 0
           OR coalesce(p.element_missing, false) AS missing,
           NOT coalesce(regexp_full_match(json_extract_string(v, '$.timestamp'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                        AND try_strptime(json_extract_string(v, '$.timestamp'), '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) AS bad_time,
           coalesce(p.element_bad, false) AS bad_value
    FROM m LEFT JOIN per_record p USING ("partition", "offset")
)
SELECT decode(key) AS sensor_id, CAST(timezone('UTC', "timestamp") AS DATE) AS day,
       CASE WHEN v IS NULL THEN 'malformed'
            WHEN missing THEN 'missing_field'
            WHEN bad_time THEN 'bad_timestamp'
            WHEN bad_value THEN 'bad_value'
            ELSE 'valid' END AS status
FROM checked
), counts AS (
    SELECT sensor_id, day, status, count(*) AS records FROM statuses GROUP BY ALL
)
SELECT sensor_id, day, status, records, records / sum(records) OVER (PARTITION BY sensor_id, day) AS share
FROM counts

