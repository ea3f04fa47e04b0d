-- Correlation of hourly dust and weather means per location; null where either side never changes.
WITH obj AS (
    SELECT decode(value) AS v FROM sensor_messages
), arr AS (
    SELECT v FROM obj WHERE json_valid(v) AND json_type(v) = 'OBJECT' AND json_type(v, '$.sensordatavalues') = 'ARRAY'
), elem AS (
    SELECT TRY_CAST(json_extract_string(v, '$.location.id') AS INTEGER) AS location_id,
           try_strptime(json_extract_string(v, '$.timestamp'), '%Y-%m-%d %H:%M:%S') AS ts,
           unnest(CAST(json_extract(v, '$.sensordatavalues') AS JSON[])) AS r
    FROM arr
), val AS (
    SELECT location_id, date_trunc('hour', ts) AS hour, json_extract_string(r, '$.value_type') AS value_type,
           CAST(TRY_CAST(trim(json_extract_string(r, '$.value')) AS FLOAT) AS DOUBLE) AS value
    FROM elem WHERE location_id IS NOT NULL AND ts IS NOT NULL
), mean AS (
    SELECT location_id, hour, value_type, avg(value) AS value FROM val WHERE isfinite(value) GROUP BY ALL
)
SELECT d.location_id, d.value_type AS pollution_type, w.value_type AS weather_type, count(*) AS hours,
       CASE WHEN min(d.value) < max(d.value) AND min(w.value) < max(w.value) THEN corr(d.value, w.value) END AS correlation
FROM mean d JOIN mean w USING (location_id, hour)
WHERE d.value_type IN ('P1', 'P2') AND w.value_type IN ('temperature', 'humidity', 'pressure')
GROUP BY ALL HAVING count(*) >= 3
