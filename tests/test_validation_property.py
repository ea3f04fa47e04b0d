"""Validation verdicts against a plain-Python classifier over generated messages.

Messages are made up for the test: a valid measurement with random defects
(missing fields, nulls, odd timestamps, unreadable values, extra fields).
"""

from __future__ import annotations

import json
import random
import re
from pollumetry.operators.quality import validate_measurements
from builders import records

DECIMAL = re.compile(r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$")
STAMP = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
SCHEMA_FIELDS = {"id", "timestamp", "location", "sensor", "sensordatavalues"}


def expected_status(text: str, strict: bool) -> str:
    try:
        obj = json.loads(text)
    except ValueError:
        return "malformed"
    if not isinstance(obj, dict):
        return "malformed"

    def present(d, k):
        return isinstance(d, dict) and d.get(k) is not None

    arr = obj.get("sensordatavalues")
    if (
        not all(present(obj, k) for k in ("id", "timestamp", "location", "sensor"))
        or not present(obj["location"], "id")
        or not present(obj["sensor"], "id")
        or not isinstance(arr, list)
        or not arr
        or any(not isinstance(r, dict) or any(r.get(k) is None for k in ("id", "value", "value_type")) for r in arr)
    ):
        return "missing_field"
    ts = obj["timestamp"]
    if not isinstance(ts, str) or not STAMP.match(ts) or int(ts[5:7]) > 12 or int(ts[8:10]) > 28 or int(ts[11:13]) > 23:
        return "bad_timestamp"
    for r in arr:
        v = r["value"] if isinstance(r["value"], str) else json.dumps(r["value"])
        if not DECIMAL.match(v) or float(v) in (float("inf"), float("-inf")):
            return "bad_value"
    if strict and set(obj) - SCHEMA_FIELDS:
        return "unknown_field"
    return "valid"


def generated(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    out = []
    for i in range(n):
        obj = {
            "id": i,
            "timestamp": "2024-01-01 12:00:00",
            "location": {"id": 7, "latitude": "48.1"},
            "sensor": {"id": 1 + i % 5, "pin": "1"},
            "sensordatavalues": [{"id": f"r{i}", "value": "12.5", "value_type": "P1"}, {"id": f"s{i}", "value": "3", "value_type": "P2"}],
        }
        for _ in range(rng.randint(0, 2)):
            defect = rng.randrange(10)
            if defect == 0:
                obj.pop(rng.choice(["id", "timestamp", "location", "sensor", "sensordatavalues"]), None)
            elif defect == 1:
                obj[rng.choice(["id", "timestamp", "location", "sensor"])] = None
            elif defect == 2 and isinstance(obj.get("sensordatavalues"), list) and obj["sensordatavalues"]:
                obj["sensordatavalues"][0][rng.choice(["id", "value", "value_type"])] = None
            elif defect == 3:
                obj["timestamp"] = rng.choice(["2024-01-01T12:00:00", "2024-1-1 12:00:00", "2024-13-01 12:00:00", "yesterday"])
            elif defect == 4 and isinstance(obj.get("sensordatavalues"), list) and obj["sensordatavalues"]:
                obj["sensordatavalues"][-1]["value"] = rng.choice(["nan", "inf", "12,7", "", "-", "1.2.3", " 4 ", "1e3", "-0.5", "ERR"])
            elif defect == 5:
                obj["extra_field"] = "extra_value"
            elif defect == 6:
                obj["sensordatavalues"] = []
            elif defect == 7 and isinstance(obj.get("location"), dict):
                obj["location"].pop("id", None)
            elif defect == 8:
                obj["sensordatavalues"] = None
        text = json.dumps(obj)
        if rng.random() < 0.05:
            text = text[: rng.randint(1, len(text) - 1)]
        out.append(text)
    return out


def test_validation_matches_plain_python(spark):
    texts = generated(400, seed=11)
    df = records(spark, texts)
    for strict in (False, True):
        got = {r.offset: r.status for r in validate_measurements(df, strict).collect()}
        mismatches = [(texts[i], got[i], expected_status(texts[i], strict)) for i in range(len(texts)) if got[i] != expected_status(texts[i], strict)]
        assert not mismatches, mismatches[:3]
