"""Readers for raw files as they land: quote CSV exports, statement JSON, comment threads.

Every reader declares its schema, so nothing is inferred from the data and a
changed file cannot silently change the types of a job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.parsing import COMMENT_DATE_FORMATS, parse_first_date, parse_first_timestamp
from marketlens.operators.ranking import number_rows

SEVEN_FIELD = ("date_text", "close_text", "open_text", "high_text", "low_text", "volume_text", "change_text")
SIX_FIELD = ("date_text", "close_text", "open_text", "high_text", "low_text", "change_text")
#: The most tasks that list folders before a read.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _text_schema(names: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def read_quote_exports(spark: SparkSession, path: str, has_volume: bool = True) -> DataFrame:
    """Read a folder of quote export CSVs (one file per symbol) into export lines.

    Fields are read by position as text, the header line is skipped, and the
    file name and line number come from the file itself. Dot-files are ignored
    (Spark skips hidden files). Six-field files (yields) have no volume.
    Columns match the landed ``quote_exports`` table.
    """
    names = SEVEN_FIELD if has_volume else SIX_FIELD
    raw = (
        spark.read.option("header", True)
        .option("encoding", "UTF-8")
        .option("multiLine", False)
        .schema(_text_schema(names))
        .csv(path)
        .withColumn("file_name", F.col("_metadata.file_name"))
        .withColumn("_file", F.col("_metadata.file_path"))
        .withColumn("_block", F.col("_metadata.file_block_start"))
    )
    if not has_volume:
        raw = raw.withColumn("volume_text", F.lit(None).cast("string"))
    # Lines are numbered within each file in file order: by the start offset of
    # the file split that holds them, then by read order inside the split.
    ordered = raw.withColumn("_pos", F.monotonically_increasing_id())
    numbered = number_rows(ordered, [F.col("_block"), F.col("_pos")], partition_by=["_file"], name="line_no")
    return numbered.select(
        "file_name",
        F.col("line_no").cast("int").alias("line_no"),
        "date_text",
        "close_text",
        "open_text",
        "high_text",
        "low_text",
        "volume_text",
        "change_text",
    )


def read_quote_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of downloaded quote files with and without a volume field in one run.

    Fields are read by position as text. A file has no volume if none of its lines has a
    seventh field; its last field then is the change. Dot-files are skipped, as Spark
    does with hidden files. Columns are those of ``read_quote_exports`` without line
    numbers, which would need the lines of a file in one order.
    """
    lines = (
        spark.read.option("header", True).option("encoding", "UTF-8").schema(_text_schema(SEVEN_FIELD)).csv(path)
        .withColumn("file_name", F.col("_metadata.file_name")).withColumn("_file", F.col("_metadata.file_path"))
    )
    layouts = lines.groupBy("_file").agg((F.count("change_text") > 0).alias("_seven"))
    return lines.join(layouts, "_file").select(
        "file_name", "date_text", "close_text", "open_text", "high_text", "low_text",
        F.when(F.col("_seven"), F.col("volume_text")).alias("volume_text"),
        F.when(F.col("_seven"), F.col("change_text")).otherwise(F.col("volume_text")).alias("change_text"),
    )


def load_typed_csv(spark: SparkSession, path: str, schema: T.StructType, date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Bulk-load a headed CSV into a declared schema; any line that does not fit fails the load."""
    return (
        spark.read.option("header", True)
        .option("mode", "FAILFAST")
        .option("dateFormat", date_format)
        .schema(schema)
        .csv(path)
    )


def load_csv_auto_dates(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    date_columns: Sequence[str] = (),
    time_columns: Sequence[str] = (),
    formats: Sequence[str] = COMMENT_DATE_FORMATS,
) -> DataFrame:
    """Read a headed CSV as text, strip surrounding quotes, and detect date and time formats per value.

    Dates are read in the first of ``formats`` that fits. Times are read in the same date
    formats with a time of day behind them, after a blank or a 'T' and with or without
    seconds and their fraction; a date alone is its midnight. Other text becomes NULL.
    """
    df = spark.read.option("header", True).option("quote", '"').schema(_text_schema(columns)).csv(path)
    out = df
    for c in date_columns:
        out = out.withColumn(c, parse_first_date(c, formats))
    for c in time_columns:
        out = out.withColumn(c, parse_first_timestamp(c, formats))
    return out


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV with inferred types (for small exploratory files only)."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


PAYLOAD_FILE_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)


def read_csv_exports(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read CSV files with a header, also from one folder per symbol; without ``schema`` all columns are text.

    Spark lists many folders with one task each. Thousands of tasks of a few
    milliseconds would take longer than the read, so here every core lists its share.
    """
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, spark.sparkContext.defaultParallelism)
    try:
        reader = spark.read.option("header", True)
        return (reader.schema(schema) if schema else reader).csv(path)
    finally:
        spark.conf.set(LISTING_TASKS, before)


def read_statement_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed statement payloads as JSON lines with the declared payload schema.

    The provider's response stays as text in ``body``; parsing and gating are
    done by the fundamentals operators so bad payloads can be set aside.
    """
    return spark.read.schema(PAYLOAD_FILE_SCHEMA).json(path)


THREAD_FILE_SCHEMA = T.StructType(
    [
        T.StructField("thread_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("created_utc", T.LongType()),
        T.StructField(
            "comments",
            T.ArrayType(T.StructType([T.StructField("comment_id", T.LongType()), T.StructField("body", T.StringType())])),
        ),
    ]
)


def read_thread_comments(spark: SparkSession, path: str) -> DataFrame:
    """Flatten landed threads (JSON lines with a listing-ordered comment array).

    Returns one row per expanded comment with its 1-based ``position`` in the
    listing; "more" stubs (NULL body) are dropped.
    """
    threads = spark.read.schema(THREAD_FILE_SCHEMA).json(path)
    return (
        threads.select("thread_id", F.posexplode("comments").alias("_p", "_c"))
        .filter(F.col("_c.body").isNotNull())
        .select(
            "thread_id",
            (F.col("_p") + 1).cast("int").alias("position"),
            F.col("_c.comment_id").alias("comment_id"),
            F.col("_c.body").alias("body"),
        )
    )
