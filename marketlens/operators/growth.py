"""Company quarters over time: yearly growth and daily valuation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import safe_div
from marketlens.operators.joins import latest_date_join

#: Days between a quarter and the same quarter of the year before.
YEAR_DAYS = (350, 380)
#: Oldest price, in days, that still counts as a quarter's own.
PRICE_DAYS = 7
#: Most days from the first to the last of four quarters in a row.
FOUR_QUARTERS_DAYS = 300

GROWTH = (("revenue_growth", "tot_revenue"), ("profit_growth", "oprtn_prft"), ("asset_growth", "tot_ast"), ("price_return", "stock_price"))


def growth_percent(now: Column, before: Column) -> Column:
    """Percent change; NULL unless both exist and the earlier value is above zero."""
    return F.when(before > 0, 100 * (now - before) / before)


def yearly_growth(quarters: DataFrame, prices: DataFrame) -> DataFrame:
    """Each company quarter that has a counterpart a year earlier, with its growth in percent.

    The counterpart is the company's latest quarter ``YEAR_DAYS`` days before; a range
    frame over the company's quarters finds it without a self-join. ``prices`` are daily
    closes by company_name (any case) and base_date; a quarter's price is the latest one
    at most ``PRICE_DAYS`` days old.
    """
    priced = latest_date_join(quarters, prices, "company_name", "base_dt", "company_name", "base_date", ["stock_price"], "_price_dt", PRICE_DAYS)
    far, near = max(YEAR_DAYS), min(YEAR_DAYS)
    year_before = Window.partitionBy("company_name").orderBy(F.unix_date("base_dt")).rangeBetween(-far, -near)
    prior = F.last(F.struct(F.col("base_dt").alias("prior_dt"), *[c for _, c in GROWTH])).over(year_before)
    rows = priced.withColumn("_prior", prior).filter(F.col("_prior").isNotNull())
    return rows.select("company_name", "base_dt", "_prior.prior_dt", *[growth_percent(F.col(c), F.col(f"_prior.{c}")).alias(name) for name, c in GROWTH])


def daily_valuation(quarters: DataFrame, prices: DataFrame) -> DataFrame:
    """Each company's market value and its price to book and earnings on every trading day.

    ``quarters`` has company_name, base_dt, shares, earnings and tot_cptl; a quarter is
    valid from its date until the company's next one. Days before the first quarter are
    left out. Earnings are summed over the valid quarter and the three before it, all of
    which must be known and lie within ``FOUR_QUARTERS_DAYS``.
    """
    in_order = Window.partitionBy("company_name").orderBy("base_dt")
    last_four = in_order.rowsBetween(-3, 0)
    whole = (F.count("earnings").over(last_four) == 4) & (F.datediff("base_dt", F.lag("base_dt", 3).over(in_order)) <= FOUR_QUARTERS_DAYS)
    reported = quarters.select("company_name", "base_dt", "shares", "tot_cptl", F.when(whole, F.sum("earnings").over(last_four)).alias("_year_earnings"))
    # Statement spellings of a company differ in case from quote files, and among themselves.
    names = quarters.select("company_name").distinct().withColumn("_name", F.lower("company_name"))
    days = prices.select(F.lower("company_name").alias("_name"), "base_date", "stock_price").join(names, "_name")
    valid = latest_date_join(
        days, reported, "company_name", "base_date", "company_name", "base_dt", ["shares", "tot_cptl", "_year_earnings"], "fiscal_dt", fold_case=False
    ).filter(F.col("fiscal_dt").isNotNull())
    value = F.col("stock_price") * F.col("shares")
    return valid.select(
        "company_name", "base_date", "fiscal_dt", "stock_price", value.alias("market_value"),
        safe_div(value, F.col("tot_cptl")).alias("price_to_book"), safe_div(value, F.col("_year_earnings")).alias("price_to_earnings"),
    )
