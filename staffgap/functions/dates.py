"""Date parsing for exports whose dates arrive as free text.

Each value is parsed on its own against an explicit list of layouts, so the
result never depends on what other rows look like. One regular expression
match isolates the date (and time) text; the fields are then split and
assembled with ``try_make_timestamp_ntz``, which gives NULL for impossible
dates such as 31/02.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staffgap.functions.text import _col

_TIME = r"(?:[ T]+([0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?))?"
# Two 1-2 digit fields and a year with one separator used twice, or ISO.
_ANY_SEP = r"^(?U)\s*([0-9]{1,2}([/.-])[0-9]{1,2}\2[0-9]{4}|[0-9]{4}-[0-9]{1,2}-[0-9]{1,2})" + _TIME + r"\s*$"
# Slashes only, or ISO.
_SLASHED = r"^(?U)\s*([0-9]{1,2}(/)[0-9]{1,2}/[0-9]{4}|[0-9]{4}-[0-9]{1,2}-[0-9]{1,2})" + _TIME + r"\s*$"


def _fields(c: Column, pattern: str):
    """The three date fields, in written order, and whether the year is first."""
    core = F.regexp_extract(c, pattern, 1)
    parts = F.split(F.translate(core, "/.", "--"), "-")
    first, second, third = (F.get(parts, i).try_cast("int") for i in range(3))
    year_first = F.length(F.get(parts, 0)) == 4
    return first, second, third, year_first


def _time_fields(c: Column, pattern: str):
    parts = F.split(F.regexp_extract(c, pattern, 3), ":")
    hour = F.coalesce(F.get(parts, 0).try_cast("int"), F.lit(0))
    minute = F.coalesce(F.get(parts, 1).try_cast("int"), F.lit(0))
    second = F.coalesce(F.get(parts, 2).try_cast("decimal(8,6)"), F.lit(0).cast("decimal(8,6)"))
    return hour, minute, second


def _stamp(year, month, day, hour=None, minute=None, second=None) -> Column:
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(
        year, month, day,
        zero if hour is None else hour,
        zero if minute is None else minute,
        zero.cast("decimal(8,6)") if second is None else second,
    )


def to_date_dayfirst(c) -> Column:
    """Day-first date: ``d/M/yyyy``, ``d-M-yyyy``, ``d.M.yyyy`` or ``yyyy-MM-dd``.

    A time of day is ignored. If the day-first reading isn't valid, the
    month-first reading is tried, whichever separator is used; anything else
    (``31/02/2026``, ``indefinido``, ``''``) gives NULL.
    """
    s = _col(c).cast("string")
    a, b, y, year_first = _fields(s, _ANY_SEP)
    parsed = F.when(year_first, _stamp(a, b, y)).otherwise(F.coalesce(_stamp(y, b, a), _stamp(y, a, b)))
    return parsed.cast("date")


def to_timestamp_monthfirst(c) -> Column:
    """Month-first timestamp without time zone, time of day kept.

    Accepts ``yyyy-MM-dd`` and ``M/d/yyyy``, each with an optional
    ``HH:mm[:ss]``. If the month-first reading is no valid date, ``d/M/yyyy``
    is tried, so ``13/02/2026`` still parses. Anything else gives NULL.
    """
    s = _col(c).cast("string")
    a, b, y, year_first = _fields(s, _SLASHED)
    h, mi, sec = _time_fields(s, _SLASHED)
    return F.when(year_first, _stamp(a, b, y, h, mi, sec)).otherwise(
        F.coalesce(_stamp(y, a, b, h, mi, sec), _stamp(y, b, a, h, mi, sec))
    )


def inclusive_days(start, end) -> Column:
    """Days from start to end, both included; NULL if either is NULL."""
    return (F.datediff(_col(end), _col(start)) + F.lit(1)).cast("int")


def report_stamp(as_of) -> Column:
    """Label of a run's output: the snapshot date at midnight as ``yyyy-MM-dd_HHmmss``."""
    return F.date_format(F.to_timestamp(F.lit(as_of)), "yyyy-MM-dd_HHmmss")
