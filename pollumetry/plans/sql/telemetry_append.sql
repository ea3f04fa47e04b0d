-- The telemetry store after appending every record once: the records themselves.
SELECT doc_id, runId, "timestamp", numInputRows, inputRowsPerSecond, processedRowsPerSecond, durationMs, batchDuration, state
FROM query_progress
