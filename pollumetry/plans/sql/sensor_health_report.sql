-- One health row per sending sensor key: volume, valid share, silences, neighbour anomalies, registration.
WITH statuses AS (
    SELECT * FROM (
    WITH m AS (
        SELECT "partition", "offset", key,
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
        SELECT m."partition", m."offset", m.key, m.v,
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
    SELECT decode(key) AS sensor_id,
           CASE WHEN v IS NULL THEN 'malformed'
                WHEN missing THEN 'missing_field'
                WHEN bad_time THEN 'bad_timestamp'
                WHEN bad_value THEN 'bad_value'
                ELSE 'valid' END AS status
    FROM checked
    )
),
silences AS (
    SELECT * FROM (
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
    )
),
anomalies AS (
    SELECT * FROM (
    WITH report AS (
        SELECT * FROM (
        WITH msg AS (
            SELECT decode(value) AS v FROM sensor_messages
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
        )
    ), latest AS (
        SELECT * FROM sensor_registry
        QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY registered_at DESC) = 1
    ), pos AS (
        SELECT CAST(sensor_id AS VARCHAR) AS sid, radians(latitude) AS phi, radians(longitude) AS lmb
        FROM latest WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    ), fin AS (
        SELECT r.*, p.phi, p.lmb FROM report r JOIN pos p ON p.sid = r.sensor_id
        WHERE r.pollution_level IS NOT NULL AND NOT isnan(r.pollution_level) AND NOT isinf(r.pollution_level)
    ), pairs AS (
        SELECT a.sensor_id, a.pollution_type, a."window", a.pollution_level, b.pollution_level AS nb
        FROM fin a JOIN fin b
          ON a.pollution_type = b.pollution_type AND a."window" = b."window" AND a.sensor_id <> b.sensor_id
        WHERE 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((b.phi - a.phi) / 2), 2)
                                                + cos(a.phi) * cos(b.phi) * pow(sin((b.lmb - a.lmb) / 2), 2)))) <= 25.0
    )
    SELECT sensor_id, pollution_type, "window", pollution_level, median(nb) AS neighbour_median, CAST(count(*) AS INTEGER) AS neighbours
    FROM pairs
    GROUP BY sensor_id, pollution_type, "window", pollution_level
    HAVING count(*) >= 2 AND abs(pollution_level - median(nb)) > 25
    )
),
volume AS (
    SELECT sensor_id, count(*) AS messages, avg(CASE WHEN status = 'valid' THEN 1.0 ELSE 0.0 END) AS valid_share
    FROM statuses WHERE sensor_id IS NOT NULL GROUP BY sensor_id
), silent AS (
    SELECT sensor_id, count(*) AS silences, max(gap_s) AS longest_gap_s FROM silences GROUP BY sensor_id
), odd AS (
    SELECT sensor_id, count(*) AS anomalies FROM anomalies GROUP BY sensor_id
), known AS (
    SELECT DISTINCT CAST(sensor_id AS VARCHAR) AS sensor_id FROM sensor_registry
)
SELECT v.sensor_id, v.messages, v.valid_share,
       coalesce(s.silences, 0) AS silences, s.longest_gap_s,
       coalesce(o.anomalies, 0) AS anomalies, k.sensor_id IS NOT NULL AS registered
FROM volume v
LEFT JOIN silent s USING (sensor_id)
LEFT JOIN odd o USING (sensor_id)
LEFT JOIN known k USING (sensor_id)
