"""Quote exports: parsing, line selection, USD conversion, moves and typed loads.

A raw export line carries text fields exactly as exported (``2024- 12- 31``,
``2,655.28``, ``-1.81%``). The symbol is the lower-cased file stem. Exports
repeat files, list some dates twice with different closes, and contain junk
such as '-', so every job picks one line per symbol and day with the same rule:
the smallest line number (the newest listing), ties to the smallest close.
That choice is a ``min`` over a struct, which Spark aggregates partially on the
map side, so repeated files cost no extra shuffle volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import (
    file_stem_symbol,
    parse_dashed_date,
    parse_number,
    parse_percent,
    parse_volume,
    percent_text,
    round_half_even_binary,
    safe_div,
    sign_int,
)

PRICE_FIELDS = ("close_text", "open_text", "high_text", "low_text")
TYPED_PRICE = "decimal(10,3)"
TEXT_LIMIT = 10


def quote_lines(*exports: DataFrame) -> DataFrame:
    """Stack export tables of the same layout (equities and market-wide series)."""
    out = exports[0]
    for other in exports[1:]:
        out = out.unionByName(other)
    return out


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add symbol, base_date and numeric close/open/high/low parsed from text."""
    return lines.select(
        "*",
        file_stem_symbol("file_name").alias("symbol"),
        parse_dashed_date("date_text").alias("base_date"),
        parse_number("close_text").alias("close"),
        parse_number("open_text").alias("open"),
        parse_number("high_text").alias("high"),
        parse_number("low_text").alias("low"),
    )


def pick_daily_line(parsed: DataFrame, order: list[str], payload: list[str], key=("symbol", "base_date")) -> DataFrame:
    """One line per key: the smallest ``order`` tuple; ``payload`` columns come along.

    The payload also breaks any remaining tie, so the choice is deterministic.
    """
    best = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload if c not in order]))
    return parsed.groupBy(*key).agg(best.alias("_best")).select(*key, "_best.*")


def rates_by_symbol(usd_rates: DataFrame) -> DataFrame:
    """One USD rate per lower-cased symbol; conflicting rows resolve to the smallest rate."""
    return usd_rates.groupBy(F.lower("symbol").alias("symbol")).agg(F.min("usd_per_unit").alias("usd_per_unit"))


def usd_close(close: Column, rate: Column) -> Column:
    """Close in USD: close × rate rounded to 2 places (half-even on the binary value);
    symbols without a rate are quoted in USD and pass through unrounded."""
    return F.when(rate.isNotNull(), round_half_even_binary(close * rate, 2)).otherwise(close)


def daily_usd_lines(lines: DataFrame, usd_rates: DataFrame, with_change: bool = True) -> DataFrame:
    """The selected line per symbol and date with its USD close (and exported change).

    Columns: symbol, base_date, line_no, close, stock_price[, change_text].
    Without ``with_change`` the change text is neither carried nor read.
    """
    parsed = parse_lines(lines).filter(F.col("base_date").isNotNull() & F.col("close").isNotNull())
    best = pick_daily_line(parsed, ["line_no", "close"], ["change_text"] if with_change else [])
    rates = rates_by_symbol(usd_rates)
    joined = best.join(rates, on="symbol", how="left")
    return joined.select(
        "symbol",
        "base_date",
        "line_no",
        "close",
        usd_close(F.col("close"), F.col("usd_per_unit")).alias("stock_price"),
        *(["change_text"] if with_change else []),
    )


def usd_prices(lines: DataFrame, usd_rates: DataFrame) -> DataFrame:
    """One USD close per symbol and trading day: company_name, base_date, stock_price."""
    return daily_usd_lines(lines, usd_rates, with_change=False).select(
        F.col("symbol").alias("company_name"), "base_date", "stock_price"
    )


def daily_moves(lines: DataFrame, usd_rates: DataFrame) -> DataFrame:
    """USD close plus the export's own close-to-close change and its direction."""
    d = daily_usd_lines(lines, usd_rates)
    move = parse_percent("change_text")
    return d.select(
        F.col("symbol").alias("company_name"),
        "base_date",
        "stock_price",
        move.alias("fluctuation_value"),
        sign_int(move).alias("fluctuation_check"),
    )


def intraday_change(lines: DataFrame) -> DataFrame:
    """Open-to-close percent change per symbol and day, as text like '-0.82%'."""
    parsed = parse_lines(lines).filter(
        F.col("base_date").isNotNull() & F.col("close").isNotNull() & F.col("open").isNotNull()
    )
    best = pick_daily_line(parsed, ["line_no", "close"], ["open"])
    pct = safe_div(F.col("close") - F.col("open"), F.col("open")) * 100
    return best.select(
        "symbol",
        F.col("base_date").alias("base_dt"),
        F.col("open").alias("open_price"),
        F.col("close").alias("close_price"),
        percent_text(pct).alias("change_percent"),
    )


def _typed_prices(lines: DataFrame) -> DataFrame:
    return lines.select(
        "*",
        file_stem_symbol("file_name").alias("symbol"),
        parse_dashed_date("date_text").alias("base_dt"),
        *[
            F.regexp_replace(c, ",", "").try_cast(TYPED_PRICE).alias(c.replace("_text", "_dec"))
            for c in PRICE_FIELDS
        ],
    )


def contract_checks(lines: DataFrame) -> DataFrame:
    """Each line with an array of the typed-load rules it breaks.

    bad_date: no yyyy-MM-dd date once spaces are removed. bad_price: a price that
    is not a number or does not fit decimal(10,3). long_text: volume or change
    text over 10 characters. missing_change: no change text.
    """
    t = _typed_prices(lines)
    bad_price = F.lit(False)
    for c in PRICE_FIELDS:
        bad_price = bad_price | F.col(c.replace("_text", "_dec")).isNull()
    long_text = (F.coalesce(F.length("volume_text"), F.lit(0)) > TEXT_LIMIT) | (
        F.coalesce(F.length("change_text"), F.lit(0)) > TEXT_LIMIT
    )
    reasons = F.filter(
        F.array(
            F.when(F.col("base_dt").isNull(), F.lit("bad_date")),
            F.when(bad_price, F.lit("bad_price")),
            F.when(long_text, F.lit("long_text")),
            F.when(F.col("change_text").isNull(), F.lit("missing_change")),
        ),
        lambda r: r.isNotNull(),
    )
    return t.withColumn("violations", reasons)


def contract_violations(lines: DataFrame) -> DataFrame:
    """One row per line and broken rule; identical repeated lines are reported once."""
    checked = contract_checks(lines)
    return (
        checked.select("file_name", "line_no", F.explode("violations").alias("reason"), "date_text")
        .distinct()
    )


def typed_quotes(lines: DataFrame) -> DataFrame:
    """Typed quote table: decimal(10,3) prices, short text fields, ids per symbol.

    Lines breaking the contract are rejected; among the rest each symbol and
    date keeps the smallest line number, ties to the smallest close. ``id``
    numbers each symbol's rows 1, 2, ... in ascending date; after the daily
    selection a symbol has at most one row per calendar day, so the per-symbol
    window holds a bounded number of rows whatever the data volume.
    """
    valid = contract_checks(lines).filter(F.size("violations") == 0)
    best = pick_daily_line(
        valid,
        ["line_no", "close_dec"],
        ["open_dec", "high_dec", "low_dec", "volume_text", "change_text"],
        key=("symbol", "base_dt"),
    )
    numbered = best.withColumn("id", F.row_number().over(Window.partitionBy("symbol").orderBy("base_dt")).cast("bigint"))
    return numbered.select(
        "id",
        "symbol",
        "base_dt",
        F.col("close_dec").alias("closing_price"),
        F.col("open_dec").alias("open_price"),
        F.col("high_dec").alias("high_price"),
        F.col("low_dec").alias("low_price"),
        F.col("volume_text").alias("volume"),
        F.col("change_text").alias("change_percent"),
    )


def history_rows(lines: DataFrame) -> DataFrame:
    """Quote lines shaped as price-history rows, with the line number kept for merging."""
    parsed = parse_lines(lines).filter(F.col("base_date").isNotNull() & F.col("close").isNotNull())
    return parsed.select(
        "symbol",
        F.col("base_date").alias("base_dt"),
        "line_no",
        F.col("close").alias("closing_price"),
        F.col("open").alias("open_price"),
        F.col("high").alias("high_price"),
        F.col("low").alias("low_price"),
        F.col("volume_text").alias("volume"),
        parse_percent("change_text", drop_commas=False).alias("fluctuation_value"),
        "file_name",
    )


HISTORY_ORDER = ["line_no", "closing_price"]
HISTORY_PAYLOAD = ["open_price", "high_price", "low_price", "volume", "fluctuation_value", "file_name"]


def merge_price_history(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge history rows: per symbol and date the smallest (line_no, close) wins.

    The rule is a minimum, so merging is order-independent and idempotent:
    batches may arrive in any order or be replayed after a failure.
    """
    both = history.unionByName(incoming)
    return pick_daily_line(both, HISTORY_ORDER, HISTORY_PAYLOAD, key=("symbol", "base_dt"))


def monthly_bars(history: DataFrame) -> DataFrame:
    """Calendar-month bars of a daily price history, in the export's own currency.

    First and last prices are minima and maxima by date, so a month is folded in one
    partial aggregation without sorting its days. Missing values are passed over;
    a column without any in the month is NULL.
    """
    return history.groupBy("symbol", F.trunc("base_dt", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("trading_days"),
        F.min_by("open_price", F.when(F.col("open_price").isNotNull(), F.col("base_dt"))).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("closing_price", F.when(F.col("closing_price").isNotNull(), F.col("base_dt"))).alias("close_price"),
        F.sum(parse_volume("volume")).alias("volume"),
    )


def change_disagreements(history: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Days whose exported change differs from the change between closes by more than ``tolerance``.

    Each day is compared with the symbol's latest earlier one, however long ago; a
    symbol has one row per trading day, so its window is bounded by the calendar.
    """
    days = Window.partitionBy("symbol").orderBy("base_dt")
    rows = history.select(
        "symbol", "base_dt", F.lag("base_dt").over(days).alias("previous_dt"), "fluctuation_value",
        "closing_price", F.lag("closing_price").over(days).alias("_previous"),
    )
    change = safe_div(F.col("closing_price") - F.col("_previous"), F.col("_previous")) * 100
    compared = rows.select("symbol", "base_dt", "previous_dt", "fluctuation_value", change.alias("computed_change"))
    return compared.filter(F.abs(F.col("fluctuation_value") - F.col("computed_change")) > tolerance)


def file_moves(lines: DataFrame, usd_rates: DataFrame) -> DataFrame:
    """Every readable line of downloaded quote files as a USD close with its exported change.

    Unlike ``daily_moves``, a date that a file lists again keeps all its lines.
    """
    parsed = parse_lines(lines).filter(F.col("base_date").isNotNull() & F.col("close").isNotNull())
    move = parse_percent("change_text")
    return parsed.join(rates_by_symbol(usd_rates), on="symbol", how="left").select(
        F.col("symbol").alias("company_name"),
        "base_date",
        usd_close(F.col("close"), F.col("usd_per_unit")).alias("stock_price"),
        move.alias("fluctuation_value"),
        sign_int(move).alias("fluctuation_check"),
    )


def coverage_report(lines: DataFrame) -> DataFrame:
    """Per export file: lines, unparseable lines, distinct and repeated dates, range, layout."""
    parsed = parse_lines(lines)
    good = F.col("base_date").isNotNull() & F.col("close").isNotNull()
    per_day = parsed.groupBy("file_name", F.when(good, F.col("base_date")).alias("good_date")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~good).alias("bad"),
        F.bool_and(F.col("volume_text").isNull()).alias("no_volume"),
    )
    return per_day.groupBy("file_name").agg(
        F.sum("n").cast("bigint").alias("line_count"),
        F.sum("bad").cast("bigint").alias("bad_lines"),
        F.count("good_date").alias("distinct_dates"),
        F.count_if(F.col("good_date").isNotNull() & (F.col("n") > 1)).alias("repeated_dates"),
        F.min("good_date").alias("first_date"),
        F.max("good_date").alias("last_date"),
        F.bool_and("no_volume").alias("six_field"),
    )


def rate_conflicts(usd_rates: DataFrame) -> DataFrame:
    """Per lower-cased symbol: row count, distinct currencies, and whether rows disagree."""
    return usd_rates.groupBy(F.lower("symbol").alias("symbol")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.array_sort(F.collect_set("currency")).alias("currencies"),
        (F.count_distinct(F.struct("currency", "usd_per_unit")) > 1).alias("conflict"),
    )
