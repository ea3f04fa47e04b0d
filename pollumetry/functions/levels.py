"""Reading values: text to pollution level, and the strict decimal check."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text the float parser may read: a decimal number with optional exponent, or nan / inf / infinity,
# with surrounding white space. It keeps Java-only forms such as "12f" or "1d" out.
_FLOAT_TEXT = r"^\s*[-+]?((\d+\.?\d*|\.\d+)([eE][-+]?\d+)?|(?i:nan|inf|infinity))\s*$"

# A finite decimal number after trimming white space.
_DECIMAL_TEXT = r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$"


def float_level(text: Column) -> Column:
    """Reading text as a 32-bit float widened to double; null when unreadable.

    White space around the number is ignored and nan / inf are accepted, so a
    level can be NaN (which compares above every number in Spark).
    """
    return F.when(text.rlike(_FLOAT_TEXT), text.try_cast("float").cast("double"))


def decimal_text_is_finite(text: Column) -> Column:
    """True when ``text`` is a finite decimal number (nan and inf are not)."""
    as_double = text.try_cast("double")
    return (
        text.rlike(_DECIMAL_TEXT)
        & as_double.isNotNull()
        & ~F.isnan(as_double)
        & (F.abs(as_double) < F.lit(float("inf")))
    )


def is_finite(level: Column) -> Column:
    """True for a number; false for null, NaN and the infinities."""
    return level.isNotNull() & ~F.isnan(level) & (F.abs(level) < F.lit(float("inf")))
