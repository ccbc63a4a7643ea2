"""Calendar periods of UTC instants.

All helpers work on epoch microseconds and dates, so the result does not depend
on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_micros(c, unit: int) -> Column:
    micros = F.unix_micros(_col(c))
    return micros - F.pmod(micros, F.lit(unit))


def hour_floor(c) -> Column:
    """The whole hour at or before the instant."""
    return F.timestamp_micros(_floor_micros(c, MICROS_PER_HOUR))


def hour_ceil(c) -> Column:
    """The instant itself when it is a whole hour, else the next whole hour."""
    micros = F.unix_micros(_col(c))
    floor = micros - F.pmod(micros, F.lit(MICROS_PER_HOUR))
    return F.timestamp_micros(
        F.when(floor == micros, micros).otherwise(floor + F.lit(MICROS_PER_HOUR)))


def utc_day(c) -> Column:
    """The UTC calendar date of an instant."""
    days = (_floor_micros(c, MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def _date_start(d: Column) -> Column:
    return F.timestamp_seconds(F.unix_date(d).cast("bigint") * F.lit(86_400))


def day_start(c) -> Column:
    """00:00 UTC of the instant's day."""
    return F.timestamp_micros(_floor_micros(c, MICROS_PER_DAY))


def month_start(c) -> Column:
    """00:00 UTC on the first day of the instant's calendar month."""
    return _date_start(F.trunc(utc_day(c), "month"))


def quarter_start(c) -> Column:
    """00:00 UTC on the first day of the instant's calendar quarter."""
    return _date_start(F.trunc(utc_day(c), "quarter"))


def seconds_between(later, earlier) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    whole = diff - F.pmod(diff, F.lit(1_000_000))
    return (whole / F.lit(1_000_000)).cast("bigint")
