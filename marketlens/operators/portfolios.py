"""Groups of companies by a ratio, and the returns that followed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.growth import PRICE_DAYS, growth_percent
from marketlens.operators.joins import latest_date_join
from marketlens.operators.ranking import number_rows

#: Age in days at which a quarter's report is out, and at which it is outdated.
REPORT_DAYS = (90, 365)


def _quarter_starts(first: Column, last: Column) -> Column:
    """First days of the calendar quarters from ``first`` to ``last``."""
    starts = F.sequence(F.trunc(first, "quarter"), F.trunc(last, "quarter"), F.expr("interval 3 months"))
    return F.filter(starts, lambda day: (day >= first) & (day <= last))


def known_quarters(ratios: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per company and calendar quarter, the latest row that was out by the quarter's first day."""
    out, old = REPORT_DAYS
    days = _quarter_starts(F.date_add("base_dt", out), F.date_add("base_dt", old))
    dated = ratios.select("company_name", "base_dt", *columns, F.explode(days).alias("quarter_start"))
    latest = F.max_by(F.struct(*columns), "base_dt").alias("_latest")
    return dated.groupBy("company_name", "quarter_start").agg(latest).select("company_name", "quarter_start", "_latest.*")


def group_returns(ratios: DataFrame, prices: DataFrame, columns: Sequence[str], groups: int = 5) -> DataFrame:
    """Mean share price returns over a quarter of companies sorted into ``groups`` by each ratio.

    A company counts with the report known on the quarter's first day and prices at most
    ``PRICE_DAYS`` days old on that day and a quarter later. Companies are numbered by
    range partitioning, so a quarter of very many companies fills no single task.
    """
    at = lambda rows, day, name: latest_date_join(rows, prices, "company_name", day, "company_name", "base_date", ["stock_price"], "_dt", PRICE_DAYS).withColumnRenamed("stock_price", name).drop("_dt")
    rows = known_quarters(ratios, columns).withColumn("_next", F.add_months("quarter_start", 3))
    priced = at(at(rows, "quarter_start", "_before"), "_next", "_after")
    held = priced.select("*", growth_percent(F.col("_after"), F.col("_before")).alias("_return")).filter(F.col("_return").isNotNull())
    long = held.select(
        "company_name", "quarter_start", "_return",
        F.explode(F.array(*[F.struct(F.lit(c).alias("ratio_name"), F.col(c).alias("_value")) for c in columns])).alias("_r"),
    ).select("company_name", "quarter_start", "_return", "_r.*").filter(F.col("_value").isNotNull())
    key = ["ratio_name", "quarter_start"]
    placed = number_rows(long, ["_value", "company_name"], partition_by=key, name="_place")
    sized = placed.join(placed.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")), key)
    group = (1 + F.floor(groups * (F.col("_place") - 1) / F.col("_n"))).cast("int").alias("group_no")
    return sized.groupBy(*key, group).agg(F.count(F.lit(1)).alias("companies"), F.avg("_return").alias("mean_return"))
