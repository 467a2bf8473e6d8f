"""Month periods encoded in budget sheet names such as ``FEBRERO_26``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staffgap.config import MONTH_NAMES
from staffgap.functions.text import _col


def parse_period(c, month_names=MONTH_NAMES) -> Column:
    """``struct(year, month)`` of a sheet name, or NULL if it is not dated.

    The name is upper-cased and split on ``_``; the first part must be a
    Spanish month name and the second exactly two digits ``YY``, giving year
    ``2000 + YY``. Further parts are allowed (``febrero_26_v2``). Nothing is
    trimmed.
    """
    parts = F.split(F.upper(_col(c)), "_")
    month = F.array_position(F.array(*[F.lit(m) for m in month_names]), F.get(parts, 0)).cast("int")
    yy = F.get(parts, 1)
    dated = (F.size(parts) >= 2) & (month > 0) & yy.rlike("^[0-9]{2}$")
    return F.when(
        dated,
        F.struct((F.lit(2000) + yy.cast("int")).alias("year"), month.alias("month")),
    )


def period_start(c, month_names=MONTH_NAMES) -> Column:
    """First day of the sheet name's month, or NULL if it is not dated."""
    p = parse_period(c, month_names)
    return F.make_date(p["year"], p["month"], F.lit(1))
