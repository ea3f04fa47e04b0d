-- Newest report record per sensor, type and window: latest publish time, then partition, then offset.
WITH dec AS (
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
