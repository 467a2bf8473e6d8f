"""Part-time FTE read from weekly hours written in a job title."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staffgap.functions.text import normalize_text

# Patterns tried in order; the first hit is final even if out of range.
PART_TIME_PATTERNS = (
    r"(?U)\bPT\s*-?\s*(\d{1,2})\b",
    r"(?U)\bPT\s*-?\s*(\d{1,2})\s*(?:HRS|HORAS)?\b",
    r"(?U)\bPART\s*TIME\s*(\d{1,2})\b",
)


def part_time_hours(c) -> Column:
    """Weekly hours written in a title (``PT30``, ``PT 20 HORAS``, ``PART TIME 25``)."""
    text = normalize_text(c)
    hits = [F.nullif(F.regexp_extract(text, p, 1), F.lit("")) for p in PART_TIME_PATTERNS]
    return F.coalesce(*hits).try_cast("int")


def part_time_fte(c, week_hours: int = 44) -> Column:
    """``round(hours / week_hours, 6)`` for 1..week_hours hours, else 1.0."""
    hours = part_time_hours(c)
    return F.when(
        hours.between(1, week_hours), F.round(hours / F.lit(float(week_hours)), 6)
    ).otherwise(F.lit(1.0))
