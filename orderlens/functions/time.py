"""Timestamp parsing and day arithmetic.

All timestamps are wall-clock times with no zone (``timestamp_ntz``), so results
do not depend on the session time zone or daylight-saving gaps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.text import null_if_missing

MICROS_PER_DAY = 86_400_000_000

# 'yyyy-MM-dd HH:mm:ss', with 'T' allowed in place of the blank.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_timestamp(col: Column | str) -> Column:
    """Parse order timestamp text to ``timestamp_ntz``.

    Only 'yyyy-MM-dd HH:mm:ss' (or with 'T') naming a real date and time is
    read; every other text, impossible dates and missing tokens give NULL,
    never an error (also under ANSI mode).
    """
    text = null_if_missing(_c(col))
    return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))


def _micros(start: Column | str, end: Column | str) -> Column:
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end))


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Elapsed days from start to end, floored: minus one hour gives -1."""
    return F.floor(_micros(start, end) / F.lit(MICROS_PER_DAY)).cast("int")


def fractional_days(start: Column | str, end: Column | str) -> Column:
    """Elapsed time from start to end in days with fractions (seconds / 86,400)."""
    return (_micros(start, end) / F.lit(MICROS_PER_DAY)).cast("double")


def weekday_name(date: Column | str) -> Column:
    """Full English weekday name with a capital, e.g. 'Saturday'."""
    return F.date_format(_c(date), "EEEE")


def floor_div(num: Column, den: Column) -> Column:
    """Exact floor of ``num / den`` for longs with ``den`` > 0: num - (num mod
    den) is a multiple of den, so the decimal division is exact."""
    whole = (num - F.pmod(num, den)).cast("decimal(38,0)")
    return (whole / den.cast("decimal(38,0)")).cast("long")


def round_half_away(total: Column | str, count: Column | str, digits: int = 2) -> Column:
    """Mean ``total / count`` of integers, rounded to ``digits`` decimals with
    halves away from zero, in exact integer arithmetic (201 / 200 gives 1.01,
    where binary doubles would give 1.00). NULL when ``count`` is 0."""
    s = _c(total).cast("long")
    n = _c(count).cast("long")
    scale = 10**digits
    q = floor_div(F.abs(s) * (2 * scale) + n, n * 2)
    return F.when(n > 0, (F.signum(s) * q / F.lit(scale)).cast("double"))
