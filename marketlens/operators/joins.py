"""Joins by date: nearest and latest as-of match, exact case-insensitive match, spine alignment.

Spark has no as-of join in the DataFrame API. ``nearest_date_join`` stacks both
sides, then per key carries the last right-hand row forward along ascending
dates and again along descending dates with two running windows (one shuffle,
two sorts) instead of forming every left × right pair. A key's group holds one
price row per trading day plus its statement quarters, so its size is bounded
by the calendar, not by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nearest_date_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    left_date: str,
    right_key: str,
    right_date: str,
    right_values: Sequence[str],
    matched_date: str = "matched_date",
    fold_case: bool = True,
) -> DataFrame:
    """Give each left row the right row of the same key nearest in days.

    Either direction counts and distance is unlimited; on equal distance the
    earlier right date wins. Right rows must be unique per key and date. Left
    rows whose key has no right rows are dropped; NULL keys and dates never
    match. Keys compare case-insensitively when ``fold_case`` is set, so case
    variants never multiply rows. Returns the left columns, ``matched_date``
    and ``right_values``.
    """
    def norm(c: Column) -> Column:
        return F.lower(c) if fold_case else c

    lcols = left.columns
    lk = left.select(
        "*",
        norm(F.col(left_key)).alias("_nj_key"),
        F.col(left_date).alias("_nj_date"),
        F.lit(1).alias("_nj_side"),
    ).filter(F.col("_nj_key").isNotNull() & F.col("_nj_date").isNotNull())
    keys = lk.select("_nj_key").distinct()
    rk = (
        right.select(
            norm(F.col(right_key)).alias("_nj_key"),
            F.col(right_date).alias("_nj_date"),
            F.struct(F.col(right_date).alias("_d"), *[F.col(v) for v in right_values]).alias("_nj_r"),
            F.lit(0).alias("_nj_side"),
        )
        .filter(F.col("_nj_key").isNotNull() & F.col("_nj_date").isNotNull())
        .join(keys, on="_nj_key", how="left_semi")
    )
    both = lk.unionByName(rk, allowMissingColumns=True)
    upto = Window.partitionBy("_nj_key").orderBy(F.col("_nj_date").asc(), F.col("_nj_side").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    from_ = Window.partitionBy("_nj_key").orderBy(F.col("_nj_date").desc(), F.col("_nj_side").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    marked = both.select(
        "*",
        F.last("_nj_r", ignorenulls=True).over(upto).alias("_nj_back"),
        F.last("_nj_r", ignorenulls=True).over(from_).alias("_nj_fwd"),
    ).filter(F.col("_nj_side") == 1)
    back_gap = F.datediff(F.col("_nj_date"), F.col("_nj_back._d"))
    fwd_gap = F.datediff(F.col("_nj_fwd._d"), F.col("_nj_date"))
    chosen = (
        F.when(F.col("_nj_back").isNull(), F.col("_nj_fwd"))
        .when(F.col("_nj_fwd").isNull(), F.col("_nj_back"))
        .when(back_gap <= fwd_gap, F.col("_nj_back"))
        .otherwise(F.col("_nj_fwd"))
    )
    return (
        marked.select(*[F.col(c) for c in lcols], chosen.alias("_nj_pick"))
        .filter(F.col("_nj_pick").isNotNull())
        .select(*lcols, F.col("_nj_pick._d").alias(matched_date), *[F.col(f"_nj_pick.{v}").alias(v) for v in right_values])
    )


def latest_date_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    left_date: str,
    right_key: str,
    right_date: str,
    right_values: Sequence[str],
    matched_date: str = "matched_date",
    max_days: int | None = None,
    fold_case: bool = True,
) -> DataFrame:
    """Give each left row the right row of the same key with the latest date on or before its own.

    A right row counts for ``max_days`` days, or until the next one if that is None.
    Later right rows never count. Left rows without a match keep NULLs in
    ``matched_date`` and ``right_values``. Right rows must be unique per key and date.
    Both sides are stacked and the last right row is carried forward, so no pairs are
    formed; right rows of keys that the left side lacks are dropped first.
    """
    norm = F.lower if fold_case else (lambda c: c)
    lk = left.select(norm(F.col(left_key)).alias("_lj_key"), F.col(left_date).alias("_lj_date"), F.lit(1).alias("_lj_side"), F.struct("*").alias("_lj_left"))
    rk = right.select(
        norm(F.col(right_key)).alias("_lj_key"),
        F.col(right_date).alias("_lj_date"),
        F.lit(0).alias("_lj_side"),
        F.struct(F.col(right_date).alias("_d"), *[F.col(v) for v in right_values]).alias("_lj_right"),
    ).filter(F.col("_lj_key").isNotNull() & F.col("_lj_date").isNotNull())
    rk = rk.join(lk.select("_lj_key").distinct(), on="_lj_key", how="left_semi")
    upto = Window.partitionBy("_lj_key").orderBy("_lj_date", "_lj_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = (
        lk.unionByName(rk, allowMissingColumns=True)
        .withColumn("_lj_found", F.last("_lj_right", ignorenulls=True).over(upto))
        .filter(F.col("_lj_side") == 1)
    )
    fits = F.col("_lj_date").isNotNull() if max_days is None else F.datediff("_lj_date", "_lj_found._d") <= max_days
    match = F.when(fits, F.col("_lj_found"))
    return found.withColumn("_lj_found", match).select(
        "_lj_left.*", F.col("_lj_found._d").alias(matched_date), *[F.col(f"_lj_found.{v}").alias(v) for v in right_values]
    )


def next_date_match(
    left: DataFrame,
    left_date: str,
    right: DataFrame,
    right_date: str,
    right_values: Sequence[str],
    matched_date: str = "matched_date",
) -> DataFrame:
    """Pair each left row with the first right row strictly after its date (no key).

    Rows are partitioned by calendar year, so each window holds at most a year
    of dates from each side. A left row with no later right row in its own
    year takes the first right row of the nearest later year, read from a
    table with one row per year. Left rows with no later right row are dropped.
    Right rows must be unique per date.
    """
    lcols = left.columns
    lk = left.select("*", F.col(left_date).alias("_nx_date"), F.lit(0).alias("_nx_side")).filter(
        F.col("_nx_date").isNotNull()
    )
    rk = right.select(
        F.col(right_date).alias("_nx_date"),
        F.struct(F.col(right_date).alias("_d"), *[F.col(v) for v in right_values]).alias("_nx_r"),
        F.lit(1).alias("_nx_side"),
    ).filter(F.col("_nx_date").isNotNull())
    both = lk.unionByName(rk, allowMissingColumns=True).withColumn("_nx_year", F.year("_nx_date"))
    # Descending dates with left rows first on a shared date: the last right row
    # seen before a left row is the earliest one strictly after it.
    w = Window.partitionBy("_nx_year").orderBy(F.col("_nx_date").desc(), F.col("_nx_side").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    in_year = both.select("*", F.last("_nx_r", ignorenulls=True).over(w).alias("_nx_pick")).filter(F.col("_nx_side") == 0)
    # One row per calendar year: the year's first right row, or a year that
    # needs one. Ordered by year descending (left years first on a tie), the
    # last right row seen before a year is the first one of a later year.
    firsts = rk.groupBy(F.year("_nx_date").alias("_nx_year")).agg(F.min("_nx_r").alias("_nx_first"), F.lit(1).alias("_nx_side"))
    needs = in_year.select("_nx_year").distinct().select("_nx_year", F.lit(0).alias("_nx_side"))
    later = Window.orderBy(F.col("_nx_year").desc(), F.col("_nx_side").asc()).rowsBetween(Window.unboundedPreceding, -1)
    resolved = (
        needs.unionByName(firsts, allowMissingColumns=True)
        .select("_nx_year", "_nx_side", F.last("_nx_first", ignorenulls=True).over(later).alias("_nx_after"))
        .filter(F.col("_nx_side") == 0)
        .drop("_nx_side")
    )
    marked = in_year.join(resolved, on="_nx_year", how="left").select(
        "*", F.coalesce("_nx_pick", "_nx_after").alias("_nx_best")
    ).filter(F.col("_nx_best").isNotNull())
    return marked.select(
        *lcols, F.col("_nx_best._d").alias(matched_date), *[F.col(f"_nx_best.{v}").alias(v) for v in right_values]
    )


def join_ignore_case(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, also_on: Sequence[tuple[str, str]] = ()
) -> DataFrame:
    """Inner equi-join on case-folded names, optionally also on further column pairs."""
    cond = F.lower(left[left_key]) == F.lower(right[right_key])
    for lc, rc in also_on:
        cond = cond & (left[lc] == right[rc])
    return left.join(right, cond, "inner")


def align_on_spine(
    series: DataFrame,
    key: str,
    date: str,
    value: str,
    spine_key: str,
    keys: Sequence[str],
    names: Sequence[str],
) -> DataFrame:
    """Wide panel: one row per date of ``spine_key``, one column per series key.

    Equal to chaining left joins from the spine, given one value per key and
    date; dates that only other series have are dropped. Done as a single
    pivot aggregation instead of one join per series.
    """
    wanted = series.filter(F.col(key).isin(list(keys)))
    has_spine = F.max(F.when(F.col(key) == spine_key, F.lit(1))).alias("_spine")
    pivots = [F.max(F.when(F.col(key) == k, F.col(value))).alias(n) for k, n in zip(keys, names)]
    return (
        wanted.groupBy(date)
        .agg(has_spine, *pivots)
        .filter(F.col("_spine") == 1)
        .drop("_spine")
    )
