-- Records after 2026-03-05 00:00:00 UTC and the distinct stored ids among them.
SELECT count(*) AS records, count(DISTINCT runId) AS runs
FROM query_progress
WHERE try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S.%gZ') > TIMESTAMP '2026-03-05 00:00:00'
