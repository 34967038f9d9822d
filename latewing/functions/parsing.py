"""Parsing raw on-time text into typed values, as Column expressions.

Raw flight files carry every field as text. These helpers turn that text into
numbers, dates and fractional hours without Python UDFs, so the whole cleaning
step stays inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date layouts seen in on-time files: ISO, US short date, US date with a clock.
FLIGHT_DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy", "M/d/yyyy h:mm:ss a")

# Arrival delay strictly above this many minutes counts as late.
DELAY_THRESHOLD_MINUTES = 15.0



PLAIN_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: str | Column) -> Column:
    """Text to double; empty, non-numeric, ``NaN`` or ``NA`` give NULL.

    The text must be a plain decimal number: a cast alone would also take type suffixes like ``12d``.
    """
    v = _col(c).cast("string")
    return F.when(v.rlike(PLAIN_NUMBER), v.try_cast("double"))


def flag_is_zero(c: str | Column) -> Column:
    """True when a 0/1 flag is 0; a missing or unparseable flag counts as 0."""
    return F.coalesce(parse_number(c), F.lit(0.0)) == 0.0


def parse_flight_date(c: str | Column, formats: tuple[str, ...] = FLIGHT_DATE_FORMATS) -> Column:
    """First layout that parses wins; impossible dates and other text give NULL.

    Only layouts that have a slash or a colon where the text has one are tried, as a failed parse costs most.
    """
    s = _col(c).cast("string")
    parsed = F.lit(None).cast("date")
    for slash, colon in sorted({("/" in f, ":" in f) for f in formats}):
        alike = [F.to_date(F.try_to_timestamp(s, F.lit(f))) for f in formats if ("/" in f, ":" in f) == (slash, colon)]
        parsed = F.when((s.contains("/") == slash) & (s.contains(":") == colon), F.coalesce(*alike)).otherwise(parsed)
    return parsed


def hhmm_to_hour(c: str | Column) -> Column:
    """Scheduled HHMM text to a fractional hour, as ``hour_of_hhmm`` gives it."""
    return hour_of_hhmm(parse_number(c))


def hour_of_hhmm(number: str | Column) -> Column:
    """A scheduled HHMM number to a fractional hour.

    The value is truncated toward zero to an integer x. It is missing when
    x < 0, the minute part exceeds 59 or the hour part exceeds 23, so 2400 is
    missing; otherwise the result is hour + minute / 60.
    """
    v = _col(number)
    # trunc(v) lies in [0, 2399] exactly when -1 < v < 2400; testing the range
    # first keeps the integer cast away from huge or infinite values.
    x = v.cast("int")
    minute = x % 100
    ok = v.isNotNull() & (v > -1.0) & (v < 2400.0)
    return F.when(ok & (minute <= 59), (F.floor(x / 100) + minute / 60.0).cast("double"))


def cyclic_hour(hour: str | Column) -> tuple[Column, Column]:
    """Sine and cosine of the hour on a 24-hour circle."""
    angle = _col(hour) * F.lit(2.0 * math.pi / 24.0)
    return F.sin(angle), F.cos(angle)


def day_of_week_monday0(d: str | Column) -> Column:
    """Day of week with Monday = 0 and Sunday = 6."""
    return F.weekday(_col(d)).cast("int")


def trim_edges(c: str | Column) -> Column:
    """Remove leading and trailing white space (tabs included); NULL stays NULL."""
    return F.btrim(_col(c), F.lit(" \t\n\x0b\f\r"))


def normalize_code(c: str | Column) -> Column:
    """Trim and upper-case a carrier or airport code."""
    return F.upper(trim_edges(c))


def delay_label(delay: str | Column, threshold: float = DELAY_THRESHOLD_MINUTES) -> Column:
    """1 when the delay is strictly above the threshold, else 0 (NULL gives 0)."""
    return F.when(_col(delay) > F.lit(threshold), 1).otherwise(0).cast("int")
