-- Each series on a 5-minute grid of window starts, gaps filled with the last finite level.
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
), h AS (
    SELECT sensor_id, pollution_type, epoch_us(window_start) AS t, pollution_level AS level
    FROM history WHERE sensor_id IS NOT NULL
), obs AS (
    SELECT sensor_id, pollution_type, t,
           max(CASE WHEN level IS NOT NULL AND NOT isnan(level) AND NOT isinf(level) THEN level END) AS level
    FROM h GROUP BY ALL
), bounds AS (
    SELECT sensor_id, pollution_type, min(t) AS lo, max(t) AS hi FROM h GROUP BY ALL
), grid AS (
    SELECT sensor_id, pollution_type, unnest(generate_series(lo, hi, 300000000)) AS t FROM bounds
)
SELECT g.sensor_id, g.pollution_type, make_timestamp(g.t) AS window_start,
       last_value(o.level IGNORE NULLS) OVER (PARTITION BY g.sensor_id, g.pollution_type ORDER BY g.t
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS level,
       o.level IS NULL AS filled
FROM grid g LEFT JOIN obs o USING (sensor_id, pollution_type, t)
