"""Time expressions that do not depend on the session time zone.

Measurement times are wall-clock text without a zone and are read as UTC;
dates and formatted text are likewise derived in UTC. Appending an explicit
``Z`` before parsing, and working on epoch seconds for dates, keeps results
the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pollumetry.schemas import EVENT_TIME_FORMAT


def parse_event_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text read as UTC; null when absent or unreadable."""
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(EVENT_TIME_FORMAT + "X"))


def parse_iso_utc(text: Column) -> Column:
    """ISO-8601 text with milliseconds and a zone (``...T12:00:00.000Z``); null when unreadable."""
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_floor(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` that holds ``ts``."""
    micros = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(micros)) * F.lit(micros))


def format_utc(ts: Column) -> Column:
    """A timestamp as UTC wall-clock text ``yyyy-MM-dd HH:mm:ss``.

    Built from epoch seconds (the calendar date plus zero-padded hours,
    minutes and seconds of the day), so no time zone takes part.
    """
    secs = F.floor(F.unix_micros(ts) / F.lit(1_000_000))
    day = F.date_from_unix_date(F.floor(secs / F.lit(86_400)).cast("int")).cast("string")
    of_day = F.pmod(secs, F.lit(86_400))

    def two(x: Column) -> Column:
        return F.lpad(x.cast("int").cast("string"), 2, "0")

    clock = F.concat_ws(":", two(F.floor(of_day / 3600)), two(F.floor(F.pmod(of_day, F.lit(3600)) / 60)), two(F.pmod(of_day, F.lit(60))))
    return F.when(ts.isNotNull(), F.concat(day, F.lit(" "), clock))
