-- Telemetry rows with kind, split ids and parsed ISO time.
SELECT doc_id,
       CASE WHEN state = 'idle' THEN 'idle' ELSE 'progress' END AS kind,
       CASE WHEN coalesce(state = 'idle', false) THEN NULL ELSE runId END AS run_id,
       CASE WHEN state = 'idle' THEN runId END AS query_id,
       try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S.%gZ') AS event_at,
       numInputRows, inputRowsPerSecond, processedRowsPerSecond, durationMs, batchDuration
FROM query_progress
