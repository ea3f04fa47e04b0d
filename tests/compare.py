"""Comparing Spark results with reference rows as multisets, with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Row


def canon(value):
    """A hashable, engine-neutral form of one value; floats kept as floats."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else value
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return round(value.timestamp() * 1_000_000)
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, Row):
        return tuple(sorted((k, canon(v)) for k, v in value.asDict().items()))
    if isinstance(value, dict):
        return tuple(sorted((str(k), canon(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def _shape(value):
    """The value with every float replaced by a marker: the part that must match exactly."""
    if isinstance(value, float):
        return "<float>"
    if isinstance(value, tuple):
        return tuple(_shape(v) for v in value)
    return value


def _floats(value) -> list:
    if isinstance(value, float):
        return [value]
    if isinstance(value, tuple):
        return [f for v in value for f in _floats(v)]
    return []


def _close(a: float, b: float, rel: float) -> bool:
    if isinstance(a, str) or isinstance(b, str):
        return a == b
    if math.isinf(a) or math.isinf(b):
        return a == b
    return math.isclose(a, b, rel_tol=rel, abs_tol=rel)


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(canon(v) for v in row) for row in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(canon(v) for v in row) for row in con.execute(sql).fetchall()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> None:
    """Multiset equality: non-float values exactly, floats within a relative tolerance."""
    groups: dict = {}
    for r in actual:
        groups.setdefault(_shape(r), ([], []))[0].append(_floats(r))
    for r in expected:
        groups.setdefault(_shape(r), ([], []))[1].append(_floats(r))
    problems = []
    for shape, (got, want) in groups.items():
        if len(got) != len(want):
            problems.append((shape, len(got), len(want)))
            continue
        def key(fs):
            return [(0, 0.0) if isinstance(f, str) else (1, f) for f in fs]

        for g, w in zip(sorted(got, key=key), sorted(want, key=key)):
            if not all(_close(a, b, rel) for a, b in zip(g, w)):
                problems.append((shape, g, w))
                break
    assert not problems, f"{len(actual)} rows vs {len(expected)} expected; first differences: {problems[:3]}"
