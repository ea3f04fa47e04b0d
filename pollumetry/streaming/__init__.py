"""Structured Streaming queries: the report/alert job, landing, merging and telemetry."""
