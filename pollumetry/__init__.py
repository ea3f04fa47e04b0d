"""pollumetry: air-quality sensor analytics on Spark SQL and Structured Streaming.

The package turns raw transport records (a key, a UTF-8 JSON measurement and
the topic coordinates) into pollution reports, threshold alerts, data-quality
verdicts, sensor-health indicators, a cleaned result history and forecasts.

Layout:

* ``functions``  - column expressions (JSON parsing, float levels, hashing, geo).
* ``sources``    - readers and writers for tables, topics, CSV and telemetry.
* ``operators``  - DataFrame -> DataFrame transformations, batch and streaming.
* ``streaming``  - long-running queries: report/alert job, landing, listeners.
* ``plans``      - end-to-end jobs taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
