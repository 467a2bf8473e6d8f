"""Diagnostics over the person table, for a person to check title mapping.

The person table is given one row per roster row with a ``weight`` (how many
detail rows it stands for); counts are weighted, so they equal counts over
the fanned-out detail without building it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _w(weight: str | None):
    return F.col(weight) if weight else F.lit(1)


def unmapped_titles(df: DataFrame) -> DataFrame:
    """Rows whose non-blank title is not in the title map."""
    return df.where((F.col("title") != "") & F.col("title_group").isNull())


def unmapped_title_counts(df: DataFrame, weight: str | None = "weight") -> DataFrame:
    """Person rows per unmapped title."""
    return unmapped_titles(df).groupBy("title").agg(F.sum(_w(weight)).cast("long").alias("rows"))


def top_unmapped_titles(df: DataFrame, k: int = 20, weight: str | None = "weight") -> DataFrame:
    """The ``k`` most frequent unmapped titles, ties by title."""
    counts = unmapped_title_counts(df, weight)
    ranked = counts.orderBy(F.col("rows").desc(), F.col("title").asc()).limit(k)
    return _with_rank(ranked, [F.col("rows").desc(), F.col("title").asc()])


def _with_rank(df: DataFrame, order) -> DataFrame:
    """Attach a 1-based rank to an already limited, small result."""
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def value_counts(df: DataFrame, col: str, weight: str | None = "weight") -> DataFrame:
    """Rows per non-missing value of ``col``."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.sum(_w(weight)).cast("long").alias("rows"))
    )


def top_values(df: DataFrame, col: str, k: int = 15, weight: str | None = "weight") -> DataFrame:
    """The ``k`` most frequent values of ``col``, ties by ascending value."""
    order = [F.col("rows").desc(), F.col(col).asc()]
    return _with_rank(value_counts(df, col, weight).orderBy(*order).limit(k), order)


def describe_measure(df: DataFrame, col: str, weight: str | None = "weight") -> DataFrame:
    """Count, mean, sample standard deviation, min, linearly interpolated
    quartiles and max of ``col``, as one row; mean and deviation are
    rounded to 12 decimal places."""
    x = F.col(col).cast("double")
    w = _w(weight).cast("long")
    rows = df.where(F.col(col).isNotNull())
    agg = rows.agg(
        F.sum(w).alias("n"),
        F.sum(x * w).alias("s1"),
        F.sum(x * x * w).alias("s2"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
        F.percentile(x, [0.25, 0.5, 0.75], w).alias("q"),
    )
    mean = F.col("s1") / F.col("n")
    # Rounding in the sums must not give equal values a deviation.
    spread = F.col("min") < F.col("max")
    variance = (F.col("s2") - F.col("s1") * F.col("s1") / F.col("n")) / (F.col("n") - 1)
    return agg.select(
        F.lit(col).alias("measure"),
        F.col("n").cast("long").alias("rows"),
        F.round(mean, 12).alias("mean"),
        F.round(F.when(F.col("n") > 1, F.when(spread, F.sqrt(F.greatest(variance, F.lit(0.0)))).otherwise(0.0)), 12).alias("std"),
        "min",
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"),
        "max",
    )


def distinct_mappings(df: DataFrame) -> DataFrame:
    """Distinct (title, title group, nominal FTE) with the first roster row
    holding each; missing values compare equal."""
    return df.groupBy("title", "title_group", "nominal_fte").agg(F.min("source_row").alias("first_row"))


def sample_mappings(df: DataFrame, n: int = 25) -> DataFrame:
    """The first ``n`` distinct mappings in roster order."""
    return distinct_mappings(df).orderBy("first_row").limit(n)
