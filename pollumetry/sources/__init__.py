"""Readers and writers: stored tables, transport records, CSV summaries, telemetry."""
