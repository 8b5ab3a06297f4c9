"""Labelled comments: typed load, daily and weekly positive share, and surrogate ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import parse_first_date, parse_load_timestamp
from marketlens.operators.ranking import number_rows

LABELLED_COLUMNS = ("id", "load_dt", "base_dt", "comment_content", "comment_sentiment")


def parse_labelled_lines(lines: DataFrame) -> DataFrame:
    """Typed columns for each appended line, plus ``loadable`` (id, date and load time parse).

    Header lines, empty or 'N/A' dates and impossible dates are not loadable.
    """
    typed = lines.select(
        "*",
        F.col("id_text").try_cast("bigint").alias("id"),
        parse_load_timestamp("load_dt_text").alias("load_dt"),
        parse_first_date("base_dt_text").alias("base_dt"),
    )
    ok = F.col("id").isNotNull() & F.col("load_dt").isNotNull() & F.col("base_dt").isNotNull()
    return typed.withColumn("loadable", ok)


def load_labelled(lines: DataFrame) -> DataFrame:
    """Loadable lines as the typed table; repeated lines load once per occurrence."""
    return parse_labelled_lines(lines).filter("loadable").select(*LABELLED_COLUMNS)


def quarantined_labelled(lines: DataFrame) -> DataFrame:
    """Lines that fail to load, kept as read."""
    return parse_labelled_lines(lines).filter(~F.col("loadable")).select(*lines.columns)


def positive_share(positive, labelled):
    """100 × positive / labelled rounded half up to 2 places from the exact quotient,
    as decimal(5,2); NULL when nothing is labelled. Integer arithmetic keeps it exact:
    round(10000·p/l) = floor((20000·p + l) / (2·l))."""
    p, n = f"cast(`{positive}` as bigint)", f"cast(`{labelled}` as bigint)"
    hundredths = F.expr(f"({p} * 20000 + {n}) div ({n} * 2)")
    return F.when(F.col(labelled) > 0, (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("decimal(5,2)"))


def daily_positive_share(loaded: DataFrame, date_col: str = "base_dt", keys=()) -> DataFrame:
    """Per day (and ``keys``): percentage of labelled rows that are 'positive'."""
    counts = loaded.groupBy(*keys, date_col).agg(
        F.count_if(F.col("comment_sentiment") == "positive").alias("_pos"),
        F.count("comment_sentiment").alias("_lab"),
    )
    return counts.select(*keys, date_col, positive_share("_pos", "_lab").alias("positive_percentage"))


def weekly_share_momentum(labelled: DataFrame, closes: DataFrame, keys=("forum",)) -> DataFrame:
    """Per ``keys`` and Monday-started week: rows, pooled positive share, the
    share of the calendar week before, their difference, and the index's
    close-to-close change (percent) from the week before.

    ``labelled`` has ``keys``, base_dt and comment_sentiment; ``closes`` has
    base_date and close, one row per trading day. A week's close is that of its
    last trading day; missing weeks leave NULLs. The week before is found by an
    equi-join on the week shifted by seven days, not a window, so no task has to
    hold a whole key's or the whole calendar's weeks.
    """
    keys = list(keys)
    counts = labelled.groupBy(*keys, F.trunc("base_dt", "week").alias("week_start")).agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_if(F.col("comment_sentiment") == "positive").alias("_pos"),
        F.count("comment_sentiment").alias("_lab"),
    )
    weekly = counts.select(*keys, "week_start", "comments", positive_share("_pos", "_lab").alias("positive_percentage"))
    before = weekly.select(
        *keys, F.date_add("week_start", 7).alias("week_start"), F.col("positive_percentage").alias("previous_percentage")
    )
    week_close = (
        closes.filter(F.col("close").isNotNull() & F.col("base_date").isNotNull())
        .groupBy(F.trunc("base_date", "week").alias("week_start"))
        .agg(F.max_by(F.col("close").cast("double"), "base_date").alias("close"))
    )
    changes = week_close.join(
        week_close.select(F.date_add("week_start", 7).alias("week_start"), F.col("close").alias("_prev")), on="week_start"
    ).select("week_start", ((F.col("close") / F.col("_prev") - 1) * 100).alias("composite_change_pct"))
    return (
        weekly.join(before, on=[*keys, "week_start"], how="left")
        .join(changes, on="week_start", how="left")
        .select(
            *keys,
            "week_start",
            "comments",
            "positive_percentage",
            "previous_percentage",
            (F.col("positive_percentage") - F.col("previous_percentage")).alias("share_change"),
            "composite_change_pct",
        )
    )


def share_dispersion(shares: DataFrame, closes: DataFrame) -> DataFrame:
    """Per day: the number of groups with a share, the lowest and highest share,
    their sample standard deviation (NULL for one group), and the day's close.

    ``shares`` has base_dt and positive_percentage, one row per group and day
    (rows with a NULL share are left out); ``closes`` has base_dt and close,
    the largest close counting when a day has several. Days without a close keep
    a NULL close.
    """
    spread = shares.filter(F.col("positive_percentage").isNotNull()).groupBy("base_dt").agg(
        F.count(F.lit(1)).alias("forums"),
        F.min("positive_percentage").alias("min_percentage"),
        F.max("positive_percentage").alias("max_percentage"),
        F.stddev_samp(F.col("positive_percentage").cast("double")).alias("share_stddev"),
    )
    day_close = closes.filter(F.col("close").isNotNull()).groupBy("base_dt").agg(F.max("close").alias("vix_closing_price"))
    return spread.join(day_close, on="base_dt", how="left").select(
        "base_dt", "forums", "min_percentage", "max_percentage", "share_stddev", "vix_closing_price"
    )


def share_from_counts(counts: DataFrame) -> DataFrame:
    """Daily share from maintained per-day counts (positive, labelled)."""
    return counts.select("base_dt", positive_share("positive", "labelled").alias("positive_percentage"))


def number_labelled(loaded: DataFrame) -> DataFrame:
    """Surrogate ids 1..n in date order, as an identity column would assign them."""
    order = [
        F.col("base_dt").asc(),
        F.col("id").asc(),
        F.col("load_dt").asc(),
        F.col("comment_content").asc(),
        F.col("comment_sentiment").asc_nulls_first(),
    ]
    return number_rows(loaded, order, name="row_id").select(
        "row_id", "base_dt", "id", "comment_content", "comment_sentiment"
    )
