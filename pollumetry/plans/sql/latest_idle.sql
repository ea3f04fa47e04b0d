-- The newest idle telemetry record and whether it is after 2026-03-05 00:00:00 UTC.
SELECT doc_id, runId AS query_id, try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S.%gZ') AS event_at,
       try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S.%gZ') > TIMESTAMP '2026-03-05 00:00:00' AS after_t
FROM query_progress
WHERE state = 'idle' AND try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S.%gZ') IS NOT NULL
ORDER BY event_at DESC
LIMIT 1
