"""Streaming ingests of quote lines, comment versions and labelled comments.

Sources are file streams over landed Parquet, in any order and any split into
files. Each ingest keeps exactly the state its result needs (the best line per
symbol and day, the latest version per comment, positive and labelled counts
per day), checkpoints it, and upserts each micro-batch into a table by
rewriting only the table partitions the batch touches, so the final table
equals the batch job over the same input and a restart neither loses nor
repeats input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import forum as fo
from marketlens.operators import quotes as q
from marketlens.operators import sentiment as se
from marketlens.session import is_folder
from marketlens.sources.tables import table_path
from marketlens.streaming.partitioned import hash_bucket, read_table, upsert


# Buckets of the upserted tables: prices by symbol (an export file touches one
# bucket), comments by comment id; daily counts are bucketed by month.
PRICE_BUCKETS = 64
COMMENT_BUCKETS = 64


def file_stream(spark: SparkSession, folder: str, file_glob: str, schema, max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files under ``folder`` (a path or glob) whose names match ``file_glob``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream a landed table, one file or a folder of part files (its schema taken from a file footer)."""
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    if is_folder(spark, path):
        return file_stream(spark, path, "*", schema, max_files)
    return file_stream(spark, tables_dir, f"{name}.parquet", schema, max_files)


def _run(query_builder, checkpoint: str, once: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    handle = writer.start()
    if once:
        handle.awaitTermination()
    return handle


# ------------------------------------------------------------------- quotes

def _merge_prices(current: DataFrame, updates: DataFrame) -> DataFrame:
    both = current.unionByName(updates)
    return q.pick_daily_line(both, ["line_no", "close"], ["stock_price"], key=("symbol", "base_date"))


def ingest_quotes(lines: DataFrame, usd_rates: DataFrame, table_root: str, checkpoint: str, once: bool = True):
    """Stream export lines into the per-symbol USD price table.

    State: the best (smallest line_no, then close) valid line per symbol and day,
    so a better line arriving late still wins. Each micro-batch's changed keys
    are converted with the static rate table and upserted.
    """
    parsed = q.parse_lines(lines).filter(F.col("base_date").isNotNull() & F.col("close").isNotNull())
    best = parsed.groupBy("symbol", "base_date").agg(F.min(F.struct("line_no", "close")).alias("_b")).select(
        "symbol", "base_date", "_b.line_no", "_b.close"
    )
    rates = q.rates_by_symbol(usd_rates)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        priced = batch.join(rates, on="symbol", how="left").select(
            "symbol", "base_date", "line_no", "close", q.usd_close(F.col("close"), F.col("usd_per_unit")).alias("stock_price")
        )
        upsert(priced, table_root, lambda df: hash_bucket("symbol", PRICE_BUCKETS), _merge_prices)

    return _run(best.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint, once)


def read_price_table(spark: SparkSession, table_root: str) -> DataFrame:
    t = read_table(spark, table_root)
    if t is None:
        return spark.createDataFrame([], "company_name string, base_date date, stock_price double")
    return t.select(F.col("symbol").alias("company_name"), "base_date", "stock_price")


# ----------------------------------------------------------------- comments

COMMENT_COLUMNS = fo.VERSION_COLUMNS


def _merge_latest(current: DataFrame, updates: DataFrame) -> DataFrame:
    return fo.latest_versions(current.unionByName(updates), COMMENT_COLUMNS)


def ingest_comments(comments: DataFrame, table_root: str, checkpoint: str, once: bool = True):
    """Stream crawled comment versions into a table holding each comment's latest version.

    Each micro-batch is reduced to its latest version per comment and merged
    with the table by the same rule, which is order-independent, so an older
    version arriving after a newer one never replaces it.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        upsert(fo.latest_versions(batch, COMMENT_COLUMNS), table_root, lambda df: hash_bucket("comment_id", COMMENT_BUCKETS), _merge_latest)

    return _run(comments.select(*COMMENT_COLUMNS).writeStream.foreachBatch(write_batch), checkpoint, once)


def read_comment_table(spark: SparkSession, table_root: str, schema) -> DataFrame:
    t = read_table(spark, table_root)
    return t.select(*COMMENT_COLUMNS) if t is not None else spark.createDataFrame([], schema).select(*COMMENT_COLUMNS)


# ------------------------------------------------------------ daily sentiment

def _replace_counts(current: DataFrame, updates: DataFrame) -> DataFrame:
    kept = current.join(updates.select("base_dt"), on="base_dt", how="left_anti")
    return kept.unionByName(updates)


def ingest_daily_sentiment(lines: DataFrame, table_root: str, checkpoint: str, once: bool = True):
    """Stream labelled-comment lines into per-day positive and labelled counts.

    Unreadable lines (headers included) are ignored. The counts are streaming
    aggregation state in the checkpoint; each micro-batch upserts the days it
    changed with their running totals, so late lines for an old day still
    update it and a restart never counts a line twice.
    """
    loaded = se.parse_labelled_lines(lines).filter("loadable")
    counts = loaded.groupBy("base_dt").agg(
        F.count_if(F.col("comment_sentiment") == "positive").alias("positive"),
        F.count("comment_sentiment").alias("labelled"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, table_root, lambda df: F.date_format("base_dt", "yyyyMM").cast("int"), _replace_counts)

    return _run(counts.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint, once)


def read_daily_share(spark: SparkSession, table_root: str) -> DataFrame:
    t = read_table(spark, table_root)
    if t is None:
        return spark.createDataFrame([], "base_dt date, positive_percentage decimal(5,2)")
    return se.share_from_counts(t)
