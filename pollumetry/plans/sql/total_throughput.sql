-- Sum over runs of each run's mean processing and input rate (NaN and null ignored), whole table.
WITH per_run AS (
    SELECT runId,
           avg(CASE WHEN NOT isnan(processedRowsPerSecond) THEN processedRowsPerSecond END) AS ops,
           avg(CASE WHEN NOT isnan(inputRowsPerSecond) THEN inputRowsPerSecond END) AS ips
    FROM query_progress
    WHERE coalesce(state, '') <> 'idle' AND try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S.%gZ') IS NOT NULL
    GROUP BY runId
)
SELECT count(*) AS runs, sum(ops) AS total_processed_rows_per_second, sum(ips) AS total_input_rows_per_second
FROM per_run
