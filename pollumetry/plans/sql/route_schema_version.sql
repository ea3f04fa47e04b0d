-- Declared schema version per record and its route (versions 1 and 2 are processed).
WITH m AS (
    SELECT "partition", "offset", CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS v
    FROM sensor_messages
), t AS (
    SELECT "partition", "offset",
           CASE WHEN v IS NULL THEN NULL
                WHEN NOT list_contains(json_keys(v), 'schema_version') THEN 1
                WHEN json_type(v, '$.schema_version') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$.schema_version') AS INTEGER)
           END AS schema_version
    FROM m
)
SELECT "partition", "offset", schema_version,
       CASE WHEN schema_version IN (1, 2) THEN 'processed' ELSE 'held' END AS route
FROM t
