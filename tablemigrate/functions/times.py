"""Column expressions over times kept without a time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layout of provenance stamp times: yyyy-MM-dd HH:mm:ss.
STAMP_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def parse_stamp_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text as a zone-less timestamp; NULL when it is not one."""
    return F.when(text.rlike(STAMP_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def micros_within_milli(ts: Column) -> Column:
    """The microseconds of ``ts`` beyond its whole milliseconds (0..999)."""
    return (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("bigint") % 1000


def cut_to_millis(source: Column, target: Column) -> Column:
    """True when ``target`` equals ``source`` truncated to whole milliseconds and differs from it."""
    return (
        (target != source)
        & (F.timestamp_diff("MICROSECOND", target, source) == micros_within_milli(source))
    )


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def ntz_to_instant(ts: Column) -> Column:
    """The instant whose UTC wall clock is ``ts``, independent of the session time zone.

    Event-time watermarks need instants; zone-less times are mapped one to one.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), ts))


def instant_to_ntz(ts: Column) -> Column:
    """Inverse of :func:`ntz_to_instant`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch_ntz())
