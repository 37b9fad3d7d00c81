"""Wall-clock times as plain numbers, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def wall_hours(ts: Column) -> Column:
    """Whole hours from 1970 to a timestamp without zone."""
    since = ts - F.expr(EPOCH)
    return F.extract(F.lit("DAY"), since).cast("long") * 24 + F.extract(F.lit("HOUR"), since)


def wall_micros(ts: Column) -> Column:
    """Microseconds from 1970 to a timestamp without zone."""
    since = ts - F.expr(EPOCH)
    seconds = F.extract(F.lit("MINUTE"), since) * 60 + F.extract(F.lit("SECOND"), since)
    return wall_hours(ts) * 3_600_000_000 + (seconds * 1_000_000).cast("long")


def wall_clock(seconds: Column) -> Column:
    """The timestamp without zone that many seconds after 1970."""
    return F.expr(EPOCH) + F.make_dt_interval(secs=seconds)
