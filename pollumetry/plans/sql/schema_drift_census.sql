-- Records per declared schema version and sorted set of top-level fields.
WITH m AS (
    SELECT timezone('UTC', "timestamp") AS ts, CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS v
    FROM sensor_messages
), t AS (
    SELECT ts,
           CASE WHEN v IS NULL THEN NULL
                WHEN NOT list_contains(json_keys(v), 'schema_version') THEN 1
                WHEN json_type(v, '$.schema_version') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$.schema_version') AS INTEGER)
           END AS schema_version,
           CASE WHEN v IS NOT NULL THEN list_sort(list_distinct(json_keys(v))) END AS fields
    FROM m
)
SELECT schema_version, fields, count(*) AS records, min(ts) AS first_ingested, max(ts) AS last_ingested
FROM t GROUP BY schema_version, fields
