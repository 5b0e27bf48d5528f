"""Column expressions for UTC calendar arithmetic that do not depend on the session time zone.

Instants (``TIMESTAMP``) are split into UTC days, hours and fixed periods with integer
arithmetic on epoch microseconds, so results are the same whatever
``spark.sql.session.timeZone`` a caller runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def floor_div(value: Column, step: int) -> Column:
    """Integer floor division of a long column, exact for any long (no double rounding)."""
    return ((value - F.pmod(value, F.lit(step))) / F.lit(step)).cast("long")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), MICROS_PER_DAY).cast("int"))


def utc_date_of_epoch_millis(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(floor_div(ms.cast("long"), 86_400_000).cast("int"))


def period_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned period of ``seconds`` holding the instant."""
    step = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(floor_div(F.unix_micros(ts), step) * step)


def whole_seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, truncated toward zero."""
    diff = F.unix_micros(later) - F.unix_micros(earlier)
    whole = floor_div(F.abs(diff), MICROS_PER_SECOND)
    return F.when(diff >= 0, whole).otherwise(-whole)


def utc_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.ffffff]`` in UTC with trailing fraction zeros dropped.

    The epoch as a zone-less timestamp plus the instant's exact microseconds, so no
    time-zone conversion (and no daylight-saving ambiguity) is involved.
    """
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / F.lit(MICROS_PER_SECOND)).cast(
        "decimal(18,6)")
    wall = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), seconds)
    return wall.cast("string")
