"""Column expressions that clean and parse raw export values.

Every function takes and returns a ``pyspark.sql.Column`` and is built from
built-in Spark SQL functions, so it runs inside whole-stage codegen.
"""

from staffgap.functions.text import (
    display_name,
    normalize_code,
    normalize_header,
    normalize_id,
    normalize_text,
    store_key,
    strip_accents,
)
from staffgap.functions.numbers import to_number, to_number_comma
from staffgap.functions.dates import (
    inclusive_days,
    report_stamp,
    to_date_dayfirst,
    to_timestamp_monthfirst,
)
from staffgap.functions.periods import parse_period, period_start
from staffgap.functions.titles import part_time_fte, part_time_hours

__all__ = [
    "display_name",
    "inclusive_days",
    "normalize_code",
    "normalize_header",
    "normalize_id",
    "normalize_text",
    "parse_period",
    "part_time_fte",
    "part_time_hours",
    "period_start",
    "report_stamp",
    "store_key",
    "strip_accents",
    "to_date_dayfirst",
    "to_number",
    "to_number_comma",
    "to_timestamp_monthfirst",
]
