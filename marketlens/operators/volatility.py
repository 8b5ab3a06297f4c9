"""Volatility index history: ISO dates, canonical names and open-to-close change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import nan_to_null, percent_text, safe_div

PRICE_COLUMNS = (("open", "open_price"), ("high", "high_price"), ("low", "low_price"), ("close", "close_price"))


def parse_index_date(text) -> F.Column:
    """month/day/year with padded or unpadded parts."""
    return F.try_to_date(F.col(text) if isinstance(text, str) else text, "M/d/yyyy")


def transform_history(history: DataFrame) -> DataFrame:
    """Distinct rows with ISO date, canonical price names (NaN as NULL) and change text."""
    rows = history.distinct()
    prices = {new: nan_to_null(old) for old, new in PRICE_COLUMNS}
    change = safe_div(prices["close_price"] - prices["open_price"], prices["open_price"]) * 100
    return rows.select(
        "series",
        parse_index_date("date_text").alias("date"),
        *[c.alias(n) for n, c in prices.items()],
        percent_text(change).alias("change_percent"),
    ).filter(F.col("date").isNotNull())


def quarantine_history(history: DataFrame) -> DataFrame:
    """One row per distinct input row and problem: bad_date, missing_price."""
    rows = history.distinct()
    missing = F.lit(False)
    for old, _ in PRICE_COLUMNS:
        missing = missing | F.col(old).isNull() | F.isnan(old)
    reasons = F.filter(
        F.array(
            F.when(parse_index_date("date_text").isNull(), F.lit("bad_date")),
            F.when(missing, F.lit("missing_price")),
        ),
        lambda r: r.isNotNull(),
    )
    return rows.select("series", "date_text", F.explode(reasons).alias("reason"))


def renamed_history(transformed: DataFrame) -> DataFrame:
    """The stored layout after renaming: date → base_dt, close_price → closing_price."""
    return transformed.withColumnsRenamed({"date": "base_dt", "close_price": "closing_price"}).select(
        "series", "base_dt", "open_price", "high_price", "low_price", "closing_price", "change_percent"
    )
