"""Text cleaning and lenient number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.schemas import AMOUNT

# A decimal number: optional sign, digits with an optional fraction, and an
# optional exponent such as 1e-05.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The white space removed from both ends of text: space, tab, line feed,
# vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def parse_amount(c, dtype: T.DataType = AMOUNT) -> Column:
    """Amount text to a decimal, rounded half-up; NULL when it is not a number.

    Empty text, ``n/a``, ``12,5`` and values that need more integer digits than
    the type holds all give NULL instead of failing the job.
    """
    text = strip_ws(c)
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(dtype))


def is_bad_amount(c) -> Column:
    """True for amount text that is present but is not a decimal number."""
    text = strip_ws(c)
    return _col(c).isNotNull() & ~text.rlike(DECIMAL_TEXT)


def clean_level(c) -> Column:
    """KYC level text trimmed and upper-cased; empty text becomes NULL."""
    return F.nullif(F.upper(strip_ws(c)), F.lit(""))


def clean_code(c) -> Column:
    """Currency code trimmed and upper-cased (NULL stays NULL, empty stays empty)."""
    return F.upper(strip_ws(c))
