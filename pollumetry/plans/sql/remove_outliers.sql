-- History rows with finite level inside 1.5 interquartile ranges of their series.
WITH history AS (
    SELECT * FROM (WITH dec AS (
        SELECT "partition", "offset", timezone('UTC', "timestamp") AS published_at,
               json_extract_string(decode(value), '$.sensor_id') AS sensor_id,
               json_extract_string(decode(value), '$.pollution_type') AS pollution_type,
               TRY_CAST(json_extract(decode(value), '$.pollution_level') AS DOUBLE) AS pollution_level,
               try_strptime(json_extract_string(decode(value), '$.window.start'), '%Y-%m-%dT%H:%M:%S.%gZ') AS window_start,
               try_strptime(json_extract_string(decode(value), '$.window.end'), '%Y-%m-%dT%H:%M:%S.%gZ') AS window_end
        FROM result_records
        WHERE topic = 'report' AND json_valid(decode(value)) AND json_type(decode(value), '$.window') = 'OBJECT'
    )
    SELECT sensor_id, pollution_type, window_start, window_end, pollution_level, published_at
    FROM dec
    QUALIFY row_number() OVER (
        PARTITION BY sensor_id, pollution_type, window_start, window_end
        ORDER BY published_at DESC, "partition" DESC, "offset" DESC
    ) = 1
    )
), fin AS (
    SELECT * FROM history WHERE pollution_level IS NOT NULL AND NOT isnan(pollution_level) AND NOT isinf(pollution_level)
), q AS (
    SELECT sensor_id, pollution_type,
           quantile_cont(pollution_level, 0.25) AS q1, quantile_cont(pollution_level, 0.75) AS q3
    FROM fin GROUP BY sensor_id, pollution_type
)
SELECT f.sensor_id, f.pollution_type, f.window_start, f.window_end, f.pollution_level
FROM fin f JOIN q ON f.sensor_id IS NOT DISTINCT FROM q.sensor_id AND f.pollution_type IS NOT DISTINCT FROM q.pollution_type
WHERE f.pollution_level BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)
