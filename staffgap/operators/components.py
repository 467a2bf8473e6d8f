"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffgap.sources.workspace import write_once


def _lowest(links: DataFrame) -> DataFrame:
    """For each ``a``, the smallest of it and its neighbours."""
    return links.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("of"), F.least("a", "low").alias("low"))


def component_roots(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: ``node``, ``root``.

    ``links`` has columns ``a`` and ``b`` of one type. Nodes are linked to ever
    smaller ones, first their larger neighbours to the smallest neighbour and
    then the smaller ones, until every component is a star around its smallest
    node. The rounds grow with the logarithm of a component's size, and no
    component is gathered anywhere. Each round is written, so that a lost
    executor costs no more than one. Nodes without links aren't returned.
    """
    # From the larger to the smaller node of each link.
    def down(df: DataFrame) -> DataFrame:
        return df.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    links, before = write_once(down(links), "links"), None
    while True:
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = state
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.where("b > a").join(_lowest(both), F.col("a") == F.col("of")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = write_once(down(larger), "links")
        low = _lowest(large)
        smaller = large.join(low, F.col("a") == F.col("of")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = write_once(down(smaller.union(low.select(F.col("of").alias("a"), F.col("low").alias("b")))), "links")
