"""Every batch job by name, for the command line."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pollumetry.plans import forecast, history, perturb, quality, reports, sensors, streams, telemetry

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (reports, sensors, quality, history, forecast, telemetry, perturb, streams)

# Functions with the job signature that serve other jobs rather than answer a question.
_HELPERS = {"messages", "stored_history", "valid_records", "wait_for_idle", "results_table"}


def _is_job(obj) -> bool:
    if not callable(obj):
        return False
    try:
        params = list(inspect.signature(obj).parameters)
    except (TypeError, ValueError):
        return False
    return params[:2] == ["spark", "tables_dir"]


def jobs() -> dict[str, Job]:
    """Public ``(spark, tables_dir)`` functions of the job modules, by name."""
    found: dict[str, Job] = {}
    for module in _MODULES:
        for name, obj in vars(module).items():
            if _is_job(obj) and not name.startswith("_") and name not in _HELPERS and getattr(obj, "__module__", "") == module.__name__:
                found[name] = obj
    return found
