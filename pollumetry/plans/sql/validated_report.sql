-- The window report over records that pass validation.
WITH statuses AS (
    SELECT * FROM (
    WITH m AS (
        SELECT "partition", "offset",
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
        SELECT m."partition", m."offset", m.v,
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
    SELECT "partition", "offset",
           CASE WHEN v IS NULL THEN 'malformed'
                WHEN missing THEN 'missing_field'
                WHEN bad_time THEN 'bad_timestamp'
                WHEN bad_value THEN 'bad_value'
                ELSE 'valid' END AS status
    FROM checked
    )
),
msg AS (
    SELECT decode(m.value) AS v FROM sensor_messages m
    JOIN (SELECT DISTINCT "partition", "offset", status FROM statuses) s
      ON s."partition" = m."partition" AND s."offset" = m."offset" AND s.status = 'valid'
), obj AS (
    SELECT v FROM msg WHERE json_valid(v) AND json_type(v) = 'OBJECT' AND json_type(v, '$.sensordatavalues') = 'ARRAY'
), elem AS (
    SELECT v, json_extract(v, '$.sensordatavalues') AS a,
           unnest(generate_series(0, CAST(json_array_length(json_extract(v, '$.sensordatavalues')) AS BIGINT) - 1)) AS i
    FROM obj
), r AS (
    SELECT json_extract_string(v, '$.sensor.id') AS sensor_id,
           try_strptime(json_extract_string(v, '$.timestamp'), '%Y-%m-%d %H:%M:%S') AS ts,
           json_extract_string(json_extract(a, '$[' || i || ']'), '$.value_type') AS pollution_type,
           json_extract_string(json_extract(a, '$[' || i || ']'), '$.value') AS val
    FROM elem
), lv AS (
    SELECT sensor_id, ts, pollution_type,
           CASE WHEN regexp_matches(val, '^\s*[-+]?((\d+\.?\d*|\.\d+)([eE][-+]?\d+)?|(?i:nan|inf|infinity))\s*$')
                THEN CAST(TRY_CAST(trim(val) AS FLOAT) AS DOUBLE) END AS level
    FROM r WHERE pollution_type IN ('P1', 'P2') AND ts IS NOT NULL
), w AS (
    SELECT sensor_id, pollution_type, level,
           (CAST(floor(epoch(ts) / 300) AS BIGINT) - k) * 300 AS s
    FROM lv, (SELECT unnest([0, 1, 2]) AS k)
)
SELECT sensor_id, pollution_type, avg(level) AS pollution_level,
       {'start': make_timestamp(s * 1000000), 'end': make_timestamp((s + 900) * 1000000)} AS "window"
FROM w
GROUP BY sensor_id, pollution_type, s
