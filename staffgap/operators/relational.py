"""Generic relational helpers: deduplication by order, filters, projections."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def _cols(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def keep_last(df: DataFrame, keys, order: str = "source_row") -> DataFrame:
    """One row per key: the one with the greatest ``order`` value.

    A ranking window with ``row_number() == 1`` plans a partial group limit
    before the shuffle, so a hot key sends at most one row per input
    partition across the network.
    """
    w = Window.partitionBy(*_cols(keys)).orderBy(F.col(order).desc_nulls_last())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def keep_first_ranked(df: DataFrame, keys, order: Iterable[Column]) -> DataFrame:
    """One row per key: the first under an explicit ordering."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def drop_missing(df: DataFrame, cols, blank: bool = False) -> DataFrame:
    """Drop rows with NULL in any of ``cols``; with ``blank``, also ``''``."""
    cond = F.lit(True)
    for c in _cols(cols):
        cond = cond & F.col(c).isNotNull()
        if blank:
            cond = cond & (F.length(F.col(c)) > 0)
    return df.where(cond)


def filter_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Keep rows with ``lo <= col <= hi``; NULL fails."""
    return df.where(F.coalesce(F.col(col).between(lo, hi), F.lit(False)))


def filter_pattern(df: DataFrame, col: str, regex: str, keep: bool = True) -> DataFrame:
    """Keep rows whose ``col`` matches ``regex`` (or does not, with ``keep=False``).

    NULL counts as no match.
    """
    matched = F.coalesce(F.col(col).rlike(regex), F.lit(False))
    return df.where(matched if keep else ~matched)


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select, rename and order columns: ``{source: target}`` in output order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double, for reports."""
    return df.select(
        *[
            F.col(f.name).cast("double").alias(f.name) if isinstance(f.dataType, DecimalType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def keep_computed(df: DataFrame, condition: Column) -> DataFrame:
    """Keep rows meeting ``condition`` over columns ``df`` has just computed.

    A plain ``where`` is pushed below the projection that computes those
    columns, and below any redistribution before it, so an expensive
    expression such as a free-text date parse would run twice and in the
    scan's tasks. Passing each row through a generator keeps the condition
    above the projection, where it reads the computed column.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.select(F.inline(F.when(condition, F.array(row)).otherwise(F.array())))
