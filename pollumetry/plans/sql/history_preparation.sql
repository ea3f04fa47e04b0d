-- Prepared history: enriched, outliers removed, filled on the 5-minute grid with metadata carried, z-scored.
WITH history AS (
    SELECT * FROM (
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
    )
), reg AS (
    SELECT DISTINCT CAST(sensor_id AS VARCHAR) AS rid, timezone('UTC', registered_at) AS registered_at, location_id,
           upper(trim(country)) AS country
    FROM sensor_registry
), enriched AS (
    SELECT h.sensor_id, h.pollution_type, h.window_start, h.pollution_level, r.location_id, r.country
    FROM history h LEFT JOIN reg r ON r.rid = h.sensor_id AND r.registered_at <= h.window_start
    QUALIFY row_number() OVER (PARTITION BY h.sensor_id, h.pollution_type, h.window_start, h.window_end
                               ORDER BY r.registered_at DESC NULLS LAST) = 1
), fin AS (
    SELECT * FROM enriched
    WHERE pollution_level IS NOT NULL AND NOT isnan(pollution_level) AND NOT isinf(pollution_level)
), q AS (
    SELECT sensor_id, pollution_type, quantile_cont(pollution_level, 0.25) AS q1, quantile_cont(pollution_level, 0.75) AS q3
    FROM fin GROUP BY sensor_id, pollution_type
), kept AS (
    SELECT f.* FROM fin f JOIN q ON f.sensor_id IS NOT DISTINCT FROM q.sensor_id AND f.pollution_type IS NOT DISTINCT FROM q.pollution_type
    WHERE f.pollution_level BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1) AND f.sensor_id IS NOT NULL
), obs AS (
    SELECT sensor_id, pollution_type, epoch_us(window_start) AS t,
           arg_max({'level': pollution_level, 'location_id': location_id, 'country': country}, pollution_level) AS o
    FROM kept GROUP BY ALL
), bounds AS (
    SELECT sensor_id, pollution_type, min(t) AS lo, max(t) AS hi FROM obs GROUP BY ALL
), grid AS (
    SELECT sensor_id, pollution_type, unnest(generate_series(lo, hi, 300000000)) AS t FROM bounds
), filled AS (
    SELECT g.sensor_id, g.pollution_type, make_timestamp(g.t) AS window_start, o.o IS NULL AS filled,
           last_value(o.o IGNORE NULLS) OVER (PARTITION BY g.sensor_id, g.pollution_type ORDER BY g.t
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c
    FROM grid g LEFT JOIN obs o USING (sensor_id, pollution_type, t)
), leveled AS (
    SELECT sensor_id, pollution_type, window_start, c.level AS level, filled, c.location_id AS location_id, c.country AS country
    FROM filled WHERE c.level IS NOT NULL
)
SELECT sensor_id, pollution_type, window_start, level, filled,
       CASE WHEN stddev_samp(level) OVER s > 0 THEN (level - avg(level) OVER s) / stddev_samp(level) OVER s END AS z,
       location_id, country
FROM leveled
WINDOW s AS (PARTITION BY sensor_id, pollution_type)
