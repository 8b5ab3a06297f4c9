"""Row numbering and per-group top-n that stay balanced when one group is huge.

``Window.partitionBy(g).orderBy(...)`` sends every row of a group to one task,
so a group holding a third of the data becomes a straggler, and a window with no
partition runs in a single task. ``number_rows`` instead sorts globally (range
partitioning samples the keys, so a hot group is split over many partitions),
numbers rows inside each partition, and adds the count of the same group's rows
in earlier partitions. Only a per-(partition, group) summary is aggregated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import checkpoint_dir


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    partition_by: Sequence[str] = (),
    name: str = "row_no",
) -> DataFrame:
    """Add ``name``: 1, 2, ... within each ``partition_by`` group in ``order``.

    Equal to ``row_number().over(Window.partitionBy(*partition_by).orderBy(*order))``.
    Rows tied on every order column receive their numbers in any order among
    themselves, as with a window. The work is spread evenly whatever the group
    sizes, and no data passes through the Spark driver. The sorted input is
    checkpointed (a reliable checkpoint in the session's checkpoint folder).
    """
    part = list(partition_by)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    checkpoint_dir(df.sparkSession)
    # The sorted rows are tagged with their partition and position and
    # checkpointed once, so the partition summary and the final join read the
    # same rows whatever partitioning adaptive execution picks for each read,
    # and a lost executor cannot renumber a recomputed partition.
    keyed = (
        df.orderBy(*[F.col(c) for c in part], *order_cols)
        .withColumn("_ml_pid", F.spark_partition_id())
        .withColumn("_ml_idx", F.monotonically_increasing_id())
        .checkpoint()
    )
    spans = keyed.groupBy("_ml_pid", *part).agg(
        F.min("_ml_idx").alias("_ml_first"), F.count(F.lit(1)).alias("_ml_n")
    )
    before = Window.partitionBy(*part).orderBy("_ml_pid").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_ml_before", F.coalesce(F.sum("_ml_n").over(before), F.lit(0)))
    out = _join_null_safe(keyed, spans, ["_ml_pid", *part])
    return out.withColumn(
        name, (F.col("_ml_idx") - F.col("_ml_first") + F.col("_ml_before") + 1).cast("bigint")
    ).drop("_ml_pid", "_ml_idx", "_ml_first", "_ml_n", "_ml_before")


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` treating NULL keys as equal (group keys may be NULL)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond, "inner").drop(*[f"_r_{k}" for k in keys])


def top_n_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order: Sequence[Column],
    n: int,
    name: str = "rank_no",
) -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order`` and number them 1..n.

    Spark plans ``row_number() <= n`` as a partial WindowGroupLimit before the
    shuffle, so each map task forwards at most ``n`` rows per group and a hot
    group costs no more than any other.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= n)


def best_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each group in ``order`` (rank 1), planned as a partial top-1."""
    return top_n_per_group(df, keys, order, 1, name="_best_rank").drop("_best_rank")
