"""Upserts into a Parquet table that rewrite only the partitions a batch touches.

The table is partitioned by a bucket column derived from the table's key,
ideally from a part of it that input batches cluster on (a symbol, a month).
For each batch the touched buckets are read (a semi join on the partition
column, which Spark prunes at run time), merged with the batch, checkpointed so
the write does not read its own target, and written back with dynamic
partition overwrite, which replaces exactly those buckets. The merge rules are
order-independent and idempotent, so replaying a batch after a failure, even
one that stopped after some buckets were replaced, converges to the same table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import any_file, checkpoint_dir

BUCKET = "bucket"
Merge = Callable[[DataFrame, DataFrame], DataFrame]


def hash_bucket(col: Column | str, buckets: int) -> Column:
    """A stable bucket number in [0, buckets) from a column's hash."""
    c = F.col(col) if isinstance(col, str) else col
    return F.pmod(F.xxhash64(c), F.lit(buckets)).cast("int")


def _has_rows(spark: SparkSession, root: str) -> bool:
    """Whether an upsert to ``root`` has finished; one stopped before that leaves an empty folder at most."""
    return any_file(spark, f"{root.rstrip('/')}/{BUCKET}=*/part-*")


def read_table(spark: SparkSession, root: str) -> DataFrame | None:
    """The current table without its bucket column, or None before the first upsert."""
    if not _has_rows(spark, root):
        return None
    return spark.read.parquet(root).drop(BUCKET)


def upsert(updates: DataFrame, root: str, bucket_of: Callable[[DataFrame], Column], merge: Merge) -> None:
    """Merge ``updates`` into the table at ``root``, rewriting only touched buckets."""
    spark = updates.sparkSession
    checkpoint_dir(spark)
    if _has_rows(spark, root):
        touched = updates.select(bucket_of(updates).alias(BUCKET)).distinct()
        current = spark.read.parquet(root).join(touched, on=BUCKET, how="left_semi").drop(BUCKET)
    else:
        current = updates.limit(0)
    merged = merge(current, updates)
    staged = merged.withColumn(BUCKET, bucket_of(merged)).checkpoint()
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET)
        .parquet(root)
    )
