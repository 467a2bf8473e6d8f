"""Merkle trees over the rows of a dataset, with a proof for every row.

Each group of rows (a language, a source) has a tree of its own, and the roots
of the groups have one above them. A tree is built in aligned blocks of about
a thousand nodes: a block keeps each of its levels as one string of hex
digests, whose fixed-width substrings are hashed into the level above. What a
block comes to is one node of the next, smaller table, until one node is left.
The path from a row to the root takes what flanks the row's node in each
level, so a row can be checked without any other row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffgap.llm.tables import number_rows, stage

# Hex digits of a digest, and the nodes that a block holds at most.
DIGITS = 64
BLOCK_NODES = 1024


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row's values, as lowercase hex digits.

    Each value stands as its length in UTF-8 bytes, a colon and its text, and
    null as ``-``, so that no two rows of different values read alike.
    """
    texts = [(F.col(x) if isinstance(x, str) else x).cast("string") for x in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts)), 256)


def fold_path(digest: str | Column, path: str | Column) -> Column:
    """The root that a row's ``digest`` leads to along its ``path``."""
    digest = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(path, digest, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def path_digests(path: str | Column) -> Column:
    """All digests of a path as one string, from the row to the root."""
    return F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), "")


def _blocks(nodes: DataFrame, fanout: int, steps: int) -> DataFrame:
    """Nodes (``_tree_of``, ``_index``, ``digest``, ``row``) in blocks with all levels of each block."""
    size, width = fanout**steps, DIGITS * fanout

    def above(level: Column) -> Column:
        runs = F.sequence(F.lit(0), F.ceil(F.length(level) / width).cast("int") - 1)
        return F.array_join(F.transform(runs, lambda run: F.sha2(F.substring(level, run * width + 1, F.lit(width)), 256)), "").cast("binary")

    # The first block of a group ends where one node is left; later ones, even if short, rise as far as full ones.
    unfinished = lambda levels: (F.col("_block") > 0) | (F.length(F.element_at(levels, -1)) > DIGITS)
    grow = lambda levels, _: F.when(unfinished(levels), F.array_append(levels, above(F.element_at(levels, -1)))).otherwise(levels)
    blocks = nodes.groupBy("_tree_of", F.floor(F.col("_index") / size).alias("_block")).agg(
        F.sort_array(F.collect_list(F.struct("_index", "digest", "row"))).alias("nodes")
    )
    leaves = F.array_join(F.col("nodes.digest"), "").cast("binary")
    return blocks.withColumn("levels", F.aggregate(F.sequence(F.lit(1), F.lit(steps)), F.array(leaves), grow))


def _tree(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """Tables of blocks, from the given nodes up to one block for each group."""
    steps, tables = max(1, int(math.log(BLOCK_NODES, fanout))), []
    while not tables or not tables[-1].where("_block > 0").isEmpty():
        if tables:
            top = F.element_at("levels", -1).cast("string")
            nodes = tables[-1].select("_tree_of", F.col("_block").alias("_index"), top.alias("digest"), F.lit(0).alias("row"))
        tables.append(stage(_blocks(nodes, fanout, steps), "merkle-blocks"))
    return tables


def _paths(tables: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """The path of each node that a tree was built from.

    ``tops`` has for each ``_tree_of`` the ``path`` from its root on, and columns
    to be carried to all nodes of the group.
    """
    carried = [x for x in tops.columns if x not in ("_tree_of", "path")]
    above = tops.withColumn("_at", F.lit(0).cast("long"))
    for blocks in reversed(tables):
        above = above.withColumnRenamed("_tree_of", "_of").withColumnRenamed("path", "_path")
        joined = blocks.join(above, F.col("_tree_of").eqNullSafe(F.col("_of")) & (F.col("_block") == F.col("_at"))).drop("_at")

        def beside(level: Column, height: Column, place: Column) -> Column:
            at = F.floor(place / F.pow(F.lit(fanout), height)).cast("int")
            first = at - at % fanout
            part = lambda start, count: F.substring(level, start * DIGITS + 1, count * DIGITS).cast("string")
            return F.struct(part(first, at - first).alias("left"), part(at + 1, first + fanout - 1 - at).alias("right"))

        below_top = F.slice("levels", F.lit(1), F.size("levels") - 1)
        found = F.transform("nodes", lambda node, place: F.struct(
            node["_index"].alias("_at"), node["digest"].alias("digest"), node["row"].alias("row"),
            F.concat(F.transform(below_top, lambda level, height: beside(level, height, place)), F.col("_path")).alias("path"),
        ))
        above = joined.select("_tree_of", *carried, F.inline(found))
        if blocks is not tables[0]:
            above = above.drop("digest", "row")
    return above.drop("_at")


def merkle_proofs(rows: DataFrame, digest: str, group: str, order: list[str], fanout: int = 2) -> DataFrame:
    """Give every row the root of the dataset and its path to it.

    ``digest`` names the column with each row's digest (see :func:`row_digest`).
    Rows of each ``group`` are leaves in the order of ``order`` and then of
    their digests; every ``fanout`` nodes in a row are hashed into one, the last
    of a level perhaps fewer. The roots of the groups, nulls first and then by
    UTF-8 bytes, are joined to one root in the same way. Added columns: ``subroot`` (root
    of the group), ``root`` and ``path``, from the row upwards: the digests
    ``left`` and ``right`` of it in each run. A group of one row is its own
    subroot. Rows that repeat are leaves of their own; null is a value like
    others in all columns; no rows give no rows.
    """
    names = rows.columns
    leaves = stage(rows.select(F.col(group).alias("_tree_of"), F.col(digest).alias("digest"), F.struct(*names).alias("row")), "merkle-leaves")
    by = [F.col("row")[x] for x in order]
    lower = _tree(number_rows(leaves, "_tree_of", [*by, F.col("digest")], "_index"), fanout)

    top = F.element_at("levels", -1).cast("string")
    groups = lower[-1].select(F.lit(0).alias("_tree_of"), top.alias("digest"), F.struct(F.col("_tree_of").alias("name")).alias("row"))
    upper = _tree(number_rows(groups, "_tree_of", [F.col("row")["name"]], "_index"), fanout)
    no_path = F.array().cast("array<struct<left:string,right:string>>")
    found = _paths(upper, upper[-1].select("_tree_of", top.alias("root"), no_path.alias("path")), fanout)
    tops = found.select(F.col("row")["name"].alias("_tree_of"), F.col("digest").alias("subroot"), "root", "path")
    proofs = _paths(lower, tops, fanout)
    return proofs.select(*(F.col("row")[x].alias(x) for x in names), "subroot", "root", "path")
