-- The summary rows appended by a load test that started 2026-03-05 00:00:00 UTC (100 msg/s, 10 sensors).
SELECT CAST(10 AS INTEGER) AS n_sensors, CAST(100 AS INTEGER) AS msg_p_s,
       0.0::DOUBLE AS p_extra, 0.0::DOUBLE AS p_missing, 0.0::DOUBLE AS p_wrong,
       avg(inputRowsPerSecond) AS avg_ips, avg(processedRowsPerSecond) AS avg_ops,
       avg(batchDuration) AS avg_batch_duration, runId
FROM query_progress
WHERE try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S.%gZ') > TIMESTAMP '2026-03-05 00:00:00'
  AND coalesce(state, '') <> 'idle'
GROUP BY runId
