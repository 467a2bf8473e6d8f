"""Lending staff between stores of one zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffgap.functions import normalize_code, normalize_text
from staffgap.operators.feeds import latest_budget_sheet
from staffgap.operators.relational import keep_last


def store_zones(raw_budget: DataFrame) -> DataFrame:
    """The zone of each store in the latest budget sheet: ``cost_center``, ``zone``."""
    sheet = F.broadcast(latest_budget_sheet(raw_budget))
    rows = raw_budget.join(sheet, "sheet_name", "left_semi").select(normalize_code("ceco").alias("cost_center"), normalize_text("zona").alias("zone"), "source_row")
    return keep_last(rows.where("zone != ''"), ["cost_center"]).select("cost_center", "zone")


def staff_transfer_plan(summary: DataFrame, zones: DataFrame) -> DataFrame:
    """Which overstaffed store lends how much FTE to which understaffed one.

    ``summary`` has the ``fte_gap`` of each store. No store lends more than it has to
    spare or gets more than it lacks, and in each zone as much moves as is possible.
    The largest surpluses meet the largest shortages first, which keeps transfers
    few: a zone has fewer of them than stores. Stores without a zone take no part.

    The surpluses of a zone are laid end to end, and so are its shortages. Where
    a surplus lies beside a shortage, that much moves from one to the other.
    """
    stores = summary.join(zones, "cost_center").where("fte_gap != 0")
    stores = stores.select("zone", "cost_center", "store_name", F.abs("fte_gap").alias("size"), (F.col("fte_gap") > 0).alias("lends"))
    side = Window.partitionBy("zone", "lends")
    so_far = side.orderBy(F.desc("size"), "cost_center").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    laid = stores.select("*", (F.sum("size").over(so_far) - F.col("size")).alias("start"), F.sum("size").over(side).alias("total"))

    store = F.struct("cost_center", "store_name", "total")
    zone = Window.partitionBy("zone").orderBy("start", "lends")
    latest = lambda lends: F.last(F.when(F.col("lends") == F.lit(lends), store), ignorenulls=True).over(zone)
    beside = laid.select("zone", "start", latest(True).alias("giver"), latest(False).alias("taker"), F.lead("start").over(zone).alias("next"))
    end = F.least("next", "giver.total", "taker.total")
    return beside.where("giver is not null and taker is not null").select(
        "zone",
        F.col("giver.cost_center").alias("from_cost_center"),
        F.col("giver.store_name").alias("from_store"),
        F.col("taker.cost_center").alias("to_cost_center"),
        F.col("taker.store_name").alias("to_store"),
        (end - F.col("start")).alias("fte"),
    ).where("fte > 0")
