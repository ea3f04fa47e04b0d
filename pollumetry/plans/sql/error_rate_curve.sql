-- Mean rates per fault type and rate, over rows where only that fault varies.
WITH summary AS (
    SELECT * FROM (
    WITH l AS (
        SELECT file_name, line_no, list_transform(string_split(line, ','), lambda x: trim(x)) AS f
        FROM summary_lines WHERE trim(line) <> ''
    ), h AS (
        SELECT *, f[1] = 'n_sensors' AS is_header FROM l
    ), c AS (
        SELECT *, last_value(CASE WHEN is_header THEN f END IGNORE NULLS)
                  OVER (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hdr
        FROM h
    ), t AS (
        SELECT file_name, line_no,
               TRY_CAST(f[list_position(hdr, 'n_sensors')] AS DOUBLE) AS n_sensors,
               TRY_CAST(f[list_position(hdr, 'msg_p_s')] AS DOUBLE) AS msg_p_s,
               TRY_CAST(f[list_position(hdr, 'p_extra')] AS DOUBLE) AS p_extra,
               TRY_CAST(f[list_position(hdr, 'p_missing')] AS DOUBLE) AS p_missing,
               TRY_CAST(f[list_position(hdr, 'p_wrong')] AS DOUBLE) AS p_wrong,
               TRY_CAST(f[list_position(hdr, 'avg_ips')] AS DOUBLE) AS avg_ips,
               TRY_CAST(f[list_position(hdr, 'avg_ops')] AS DOUBLE) AS avg_ops,
               TRY_CAST(f[list_position(hdr, 'avg_batch_duration')] AS DOUBLE) AS avg_batch_duration,
               nullif(f[list_position(hdr, 'runId')], '') AS runId
        FROM c WHERE NOT is_header
    )
    SELECT file_name, line_no,
           CASE WHEN n_sensors = floor(n_sensors) THEN CAST(n_sensors AS INTEGER) END AS n_sensors,
           CASE WHEN msg_p_s = floor(msg_p_s) THEN CAST(msg_p_s AS INTEGER) END AS msg_p_s,
           p_extra, p_missing, p_wrong, avg_ips, avg_ops, avg_batch_duration, runId
    FROM t
    )
), per_fault AS (
    SELECT 'p_wrong' AS fault, p_wrong AS rate, avg_ips, avg_ops FROM summary WHERE p_missing = 0 AND p_extra = 0
    UNION ALL
    SELECT 'p_missing', p_missing, avg_ips, avg_ops FROM summary WHERE p_wrong = 0 AND p_extra = 0
    UNION ALL
    SELECT 'p_extra', p_extra, avg_ips, avg_ops FROM summary WHERE p_wrong = 0 AND p_missing = 0
)
SELECT fault, rate, count(*) AS rows, avg(avg_ips) AS avg_ips, avg(avg_ops) AS avg_ops
FROM per_fault GROUP BY fault, rate ORDER BY fault, rate
