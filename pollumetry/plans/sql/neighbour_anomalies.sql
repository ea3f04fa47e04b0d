-- Report rows more than 25 away from the median of other sensors within 25 km (at least 2) in the same window.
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
