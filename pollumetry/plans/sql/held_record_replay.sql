-- The report over schema versions 1 to 3; version 3 keeps its readings in another array and counts as replayed.
WITH msg AS (
    SELECT decode(value) AS v FROM sensor_messages
), obj AS (
    SELECT v, CASE WHEN NOT list_contains(json_keys(v), 'schema_version') THEN 1
                   WHEN json_type(v, '$.schema_version') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(v, '$.schema_version') AS BIGINT) END AS version
    FROM msg WHERE json_valid(v) AND json_type(v) = 'OBJECT'
), arr AS (
    SELECT v, version, CASE WHEN version = 3 THEN json_extract(v, '$.readings') ELSE json_extract(v, '$.sensordatavalues') END AS readings
    FROM obj WHERE version IN (1, 2, 3)
), elem AS (
    SELECT version, json_extract_string(v, '$.sensor.id') AS sensor_id,
           try_strptime(json_extract_string(v, '$.timestamp'), '%Y-%m-%d %H:%M:%S') AS ts, unnest(CAST(readings AS JSON[])) AS r
    FROM arr WHERE json_type(readings) = 'ARRAY'
), w AS (
    SELECT sensor_id, version, json_extract_string(r, '$.value_type') AS pollution_type,
           CAST(TRY_CAST(trim(json_extract_string(r, '$.value')) AS FLOAT) AS DOUBLE) AS level, (CAST(epoch(ts) AS BIGINT) // 300 - k) * 300 AS s
    FROM elem, (SELECT unnest([0, 1, 2]) AS k) WHERE ts IS NOT NULL
)
SELECT sensor_id, pollution_type, {'start': make_timestamp(s * 1000000), 'end': make_timestamp((s + 900) * 1000000)} AS "window",
       avg(level) AS pollution_level, count(*) FILTER (version = 3) AS replayed
FROM w WHERE pollution_type IN ('P1', 'P2')
GROUP BY sensor_id, pollution_type, s
