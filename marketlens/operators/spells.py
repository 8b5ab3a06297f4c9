"""Spells in which one yield stands above another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import safe_div
from marketlens.operators.joins import latest_date_join


def inversion_spells(panel: DataFrame, short: str, long: str, index: str, days_after: int = 182) -> DataFrame:
    """Runs of successive dates with ``short`` above ``long``, and the ``index`` return during and after each.

    Dates on which a yield is missing are passed over. A return needs the index level,
    its latest value on or before a date, at both ends. ``panel`` has one row per trading
    day, so ordering all of it takes a window of a few thousand rows.
    """
    both = panel.filter(F.col(short).isNotNull() & F.col(long).isNotNull())
    gap = F.col(short) - F.col(long)
    so_far = Window.partitionBy(F.lit(0)).orderBy("base_dt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = both.select("base_dt", gap.alias("_gap"), F.count_if(gap <= 0).over(so_far).alias("_run")).filter(F.col("_gap") > 0)
    spells = runs.groupBy("_run").agg(
        F.min("base_dt").alias("start_dt"), F.max("base_dt").alias("end_dt"), F.count(F.lit(1)).alias("spell_days"), F.max("_gap").cast("decimal(10,3)").alias("max_gap")
    ).drop("_run")
    spells = spells.crossJoin(F.broadcast(panel.agg(F.max("base_dt").alias("_last")))).withColumn("_later", F.date_add("end_dt", days_after)).withColumn("_all", F.lit("index"))
    levels = panel.filter(F.col(index).isNotNull()).select(F.lit("index").alias("_all"), "base_dt", F.col(index).cast("double").alias("_level"))
    for day in ("start_dt", "end_dt", "_later"):
        spells = latest_date_join(spells, levels, "_all", day, "_all", "base_dt", ["_level"], "_dt").drop("_dt").withColumnRenamed("_level", f"_at_{day}")
    change = lambda first, then: safe_div(F.col(then) - F.col(first), F.col(first)) * 100
    after = F.when(F.col("_later") <= F.col("_last"), change("_at_end_dt", "_at__later"))
    return spells.select("start_dt", "end_dt", "spell_days", "max_gap", change("_at_start_dt", "_at_end_dt").alias("return_during"), after.alias("return_after"))
