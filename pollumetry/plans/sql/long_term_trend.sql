-- Least-squares slope of the daily mean level on the day index, per series.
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
), per AS (
    SELECT sensor_id, pollution_type, CAST(floor(epoch(window_start) / 86400) AS BIGINT) AS period, avg(pollution_level) AS m
    FROM history
    WHERE sensor_id IS NOT NULL AND pollution_level IS NOT NULL AND NOT isnan(pollution_level) AND NOT isinf(pollution_level)
    GROUP BY ALL
)
SELECT sensor_id, pollution_type, count(*) AS periods, regr_slope(m, CAST(period AS DOUBLE)) AS slope_per_grain
FROM per GROUP BY sensor_id, pollution_type HAVING count(*) >= 2
