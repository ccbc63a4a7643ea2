"""Column expressions shared by the operators; all are Spark built-ins."""

from ledgerlake.functions.text import clean_code, clean_level, parse_amount, strip_ws
from ledgerlake.functions.timecols import (
    hour_ceil, hour_floor, month_start, quarter_start, seconds_between,
    utc_day, day_start,
)

__all__ = [
    "clean_code", "clean_level", "parse_amount", "strip_ws", "hour_ceil",
    "hour_floor", "month_start", "quarter_start", "seconds_between", "utc_day", "day_start",
]
