"""Parsing of hand-typed numbers, dates and flags; anything else becomes null.

ANSI mode makes a plain cast throw on bad input, and ``try_cast`` alone is too
lenient (it takes ``NaN`` and Java's ``12d``), so each value is first matched
against the accepted shape and only then cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional point, an optional
# exponent, with white space around it.
NUMBER_PATTERN = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*$"
# A day-first date: day/month/four-digit year, one or two digits for day and
# month, white space around it.
DAY_FIRST_PATTERN = r"^\s*\d{1,2}/\d{1,2}/\d{4}\s*$"
# The white space that the patterns' \s allows around a value.
_SPACE = " \t\n\x0b\f\r"


def _trimmed(c: Column) -> Column:
    return F.trim(c, F.lit(_SPACE))


# Characters a decimal number may hold. A text made only of them is a number
# exactly when the cast succeeds (the cast rejects misplaced signs, points
# and exponents); letters such as the 'd' of '12d', 'NaN' or 'Infinity',
# which the cast would take, never pass this test.
_NUMBER_CHARS = "0123456789+-.eE" + _SPACE


def parse_number(c: Column) -> Column:
    """Double value of a decimal-number text, or null (see NUMBER_PATTERN)."""
    only_number_chars = F.translate(c, _NUMBER_CHARS, "") == F.lit("")
    value = _trimmed(c).try_cast("double")
    # A value beyond the range of a double would make every total infinite.
    return F.when(only_number_chars & (F.abs(value) < F.lit(float("inf"))), value)


def parse_day_first_date(c: Column) -> Column:
    """Date of a ``d/M/yyyy`` text that names a real calendar day, or null."""
    return F.when(c.rlike(DAY_FIRST_PATTERN), F.try_to_date(_trimmed(c), "d/M/yyyy"))


def parse_flag(c: Column, default: int = 0) -> Column:
    """Integer flag: the number truncated toward zero; null or junk gives ``default``."""
    return F.coalesce(parse_number(c).try_cast("int"), F.lit(default))
