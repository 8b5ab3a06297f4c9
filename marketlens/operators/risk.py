"""Risk of daily price histories: volatility, beta and drawdown."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_high(prices: DataFrame, key: str, date: str, value: str, name: str = "high") -> DataFrame:
    """Add ``name``: the key's highest ``value`` up to and including each row's date.

    A history is cut into calendar years. Each year's own high is aggregated first,
    and the high of all earlier years comes from those few rows; within a year a
    running maximum does the rest. So no task holds more than a year of a key, and
    the years of a long history are spread over the cluster.
    """
    rows = prices.withColumn("_year", F.year(date))
    years = rows.groupBy(key, "_year").agg(F.max(value).alias("_top"))
    before = Window.partitionBy(key).orderBy("_year").rowsBetween(Window.unboundedPreceding, -1)
    earlier = years.select(F.col(key), "_year", F.max("_top").over(before).alias("_earlier"))
    within = Window.partitionBy(key, "_year").orderBy(date).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.join(earlier, [key, "_year"]).withColumn(name, F.greatest("_earlier", F.max(value).over(within))).drop("_year", "_earlier")


def risk_report(moves: DataFrame, benchmark: str) -> DataFrame:
    """Per company_name of ``moves``: volatility, beta against ``benchmark`` and the deepest fall.

    ``moves`` has one row per company_name and base_date with stock_price and
    fluctuation_value (percent). volatility is the sample standard deviation of the
    changes; beta pairs them with the benchmark's on shared dates; max_drawdown is
    the largest fall in percent from the highest price so far, over dates where that
    high is above zero.
    """
    index = moves.filter((F.col("company_name") == benchmark) & F.col("fluctuation_value").isNotNull()).select(
        "base_date", F.col("fluctuation_value").alias("_index")
    )
    rows = running_high(moves, "company_name", "base_date", "stock_price").join(index, "base_date", "left")
    move, slope = F.col("fluctuation_value"), F.regr_sxy("fluctuation_value", "_index") / F.regr_sxx("fluctuation_value", "_index")
    pairs = F.regr_count("fluctuation_value", "_index")
    return rows.groupBy("company_name").agg(
        F.count(move).alias("move_days"),
        F.stddev_samp(move).alias("volatility"),
        pairs.alias("paired_days"),
        F.when((pairs >= 2) & (F.regr_sxx("fluctuation_value", "_index") > 0), slope).alias("beta"),
        F.max(F.when(F.col("high") > 0, 100 * (1 - F.col("stock_price") / F.col("high")))).alias("max_drawdown"),
    )
