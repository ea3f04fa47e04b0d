-- Each window's level when it closed and with the late readings; a window closes at the first 5-minute
-- mark before which an event time at least 5 minutes after the window's end was ingested.
WITH obj AS (
    SELECT decode(value) AS v, "timestamp" AS ingested FROM sensor_messages
), arr AS (
    SELECT * FROM obj WHERE json_valid(v) AND json_type(v) = 'OBJECT' AND json_type(v, '$.sensordatavalues') = 'ARRAY'
), elem AS (
    SELECT json_extract_string(v, '$.sensor.id') AS sensor_id, ingested,
           try_strptime(json_extract_string(v, '$.timestamp'), '%Y-%m-%d %H:%M:%S') AS ts,
           unnest(CAST(json_extract(v, '$.sensordatavalues') AS JSON[])) AS r
    FROM arr
), reading AS (
    SELECT sensor_id, json_extract_string(r, '$.value_type') AS pollution_type, CAST(epoch(ts) AS BIGINT) AS t,
           CAST(floor(epoch_us(ingested) / 300000000) AS BIGINT) * 300 AS slot,
           CAST(TRY_CAST(trim(json_extract_string(r, '$.value')) AS FLOAT) AS DOUBLE) AS level
    FROM elem WHERE ts IS NOT NULL
), dust AS (
    SELECT * FROM reading WHERE pollution_type IN ('P1', 'P2')
), mark AS (
    SELECT slot + 300 AS m, max(max(t)) OVER (ORDER BY slot) - 300 AS reach FROM dust GROUP BY slot
), w AS (
    SELECT sensor_id, pollution_type, level, slot, (t // 300 - k) * 300 AS s FROM dust, (SELECT unnest([0, 1, 2]) AS k)
), closing AS (
    SELECT s, (SELECT min(m) FROM mark WHERE reach >= s + 900) AS closed_at FROM (SELECT DISTINCT s FROM w)
)
SELECT sensor_id, pollution_type,
       {'start': make_timestamp(s * 1000000), 'end': make_timestamp((s + 900) * 1000000)} AS "window",
       make_timestamp(closed_at * 1000000) AS closed_at,
       avg(level) FILTER (closed_at IS NULL OR slot < closed_at) AS published_level,
       count(*) FILTER (slot >= closed_at) AS late_readings, avg(level) AS pollution_level
FROM w JOIN closing USING (s)
GROUP BY sensor_id, pollution_type, s, closed_at
