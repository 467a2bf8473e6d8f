"""Lenient number parsing for spreadsheet text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staffgap.functions.text import _col

# A plain decimal number: optional sign, digits with an optional fraction.
# Exponents, NaN, infinity, thousands separators and commas do not qualify.
PLAIN_DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$"

# Internal numeric type for FTE amounts: exact sums that do not depend on how
# rows are partitioned. Reports cast to double.
FTE_TYPE = "decimal(38,6)"


def _trimmed(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$", "")


def to_number(c) -> Column:
    """A plain decimal as ``double``, or NULL if the text is anything else.

    The value isn't rounded, so that range checks see what the text says; amounts
    become ``FTE_TYPE`` where they enter a sum.
    Surrounding white space is allowed; ``0,5``, ``NaN``, ``#N/A`` and ``''``
    give NULL.
    """
    text = _trimmed(_col(c).cast("string"))
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def to_number_comma(c) -> Column:
    """Like :func:`to_number`, after every comma becomes a decimal point."""
    return to_number(F.translate(_col(c).cast("string"), ",", "."))
