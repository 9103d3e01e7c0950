"""Time expressions that never depend on the session time zone.

All event times are UTC wall time held in ``timestamp_ntz``.  Spark's
``date_trunc``, ``date_format`` and ``timestampdiff`` route NTZ values through
the session zone, so in a daylight-saving zone an hour bucket can come out an
hour off.  These helpers only use day numbers, field extraction and
``timestampadd``, which treat NTZ values as plain wall time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def seconds_to_ntz(seconds: Column) -> Column:
    """Whole epoch seconds (bigint) to UTC wall time."""
    return F.timestamp_add("SECOND", seconds, epoch_ntz())


def millis_to_ntz(millis: Column) -> Column:
    return F.timestamp_add("MILLISECOND", millis, epoch_ntz())


def round_epoch_seconds(epoch: Column) -> Column:
    """Epoch seconds with a fraction, rounded half up to whole seconds (bigint)."""
    return F.round(epoch.cast("decimal(38,3)"), 0).cast("bigint")


def epoch_to_event_ts(epoch: Column) -> Column:
    """``decimal`` epoch seconds -> ``timestamp_ntz`` rounded half up to the second."""
    return seconds_to_ntz(round_epoch_seconds(epoch))


def epoch_to_event_ts_ms(epoch: Column) -> Column:
    """``decimal`` epoch seconds -> ``timestamp_ntz`` keeping the milliseconds."""
    return millis_to_ntz((epoch.cast("decimal(38,3)") * 1000).cast("bigint"))


def ntz_day_start(ts: Column) -> Column:
    return ts.cast("date").cast("timestamp_ntz")


def ntz_seconds_of_day(ts: Column) -> Column:
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def ntz_to_epoch_seconds(ts: Column) -> Column:
    """UTC wall time -> whole epoch seconds, dropping any fraction."""
    return F.unix_date(ts.cast("date")).cast("bigint") * SECONDS_PER_DAY + ntz_seconds_of_day(ts).cast("bigint")


def ntz_to_epoch_micros(ts: Column) -> Column:
    """UTC wall time -> epoch microseconds."""
    fraction = (F.date_part(F.lit("SECOND"), ts) % 1 * 1_000_000).cast("bigint")
    return ntz_to_epoch_seconds(ts) * 1_000_000 + fraction


def floor_ntz(ts: Column, step_seconds: int) -> Column:
    """Floor wall time to a multiple of ``step_seconds`` counted from 1970-01-01.

    ``step_seconds`` must divide a day, so buckets restart at each midnight and
    every day starts on a bucket edge.
    """
    if SECONDS_PER_DAY % step_seconds:
        raise ValueError("step_seconds must divide 86400")
    offset = F.floor(ntz_seconds_of_day(ts) / F.lit(step_seconds)).cast("bigint") * step_seconds
    return F.timestamp_add("SECOND", offset, ntz_day_start(ts))


def hour_bucket(ts: Column) -> Column:
    return F.timestamp_add("HOUR", F.hour(ts), ntz_day_start(ts))


def add_seconds(ts: Column, seconds: int) -> Column:
    return F.timestamp_add("SECOND", F.lit(seconds), ts)


def ntz_literal(text: str) -> Column:
    """A wall-time literal such as ``'2026-03-01 00:00:00'``."""
    return F.lit(text).cast("timestamp_ntz")


def ntz_value(value) -> Column:
    """A Python ``datetime`` (naive, UTC wall time) or text as a ``timestamp_ntz`` literal."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")
