"""Column expressions shared by the operators; all run inside the JVM."""

from pollumetry.functions.json import is_json_object, parse_json_object, top_level_keys
from pollumetry.functions.levels import decimal_text_is_finite, float_level
from pollumetry.functions.time import (
    format_utc,
    parse_event_time,
    parse_iso_utc,
    utc_date,
    utc_floor,
)

__all__ = [
    "decimal_text_is_finite",
    "float_level",
    "format_utc",
    "is_json_object",
    "parse_event_time",
    "parse_iso_utc",
    "parse_json_object",
    "top_level_keys",
    "utc_date",
    "utc_floor",
]
