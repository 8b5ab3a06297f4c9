"""Writers for job outputs: CSV reports, per-symbol folders, yearly batches, tables.

Writes go through Spark's commit protocol: a folder counts as written once its
``_SUCCESS`` marker exists, which is what resumable jobs check on restart.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import delete_folder


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """UTF-8 CSV with a header, ISO dates and no index column, replacing ``path``.

    ``single_file`` is for small reports only (one task writes the file).
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(path)
    )


def write_per_symbol(df: DataFrame, path: str, key: str = "company_name", fmt: str = "csv") -> None:
    """One output folder per symbol; a rerun replaces only the symbols it writes.

    Partitioning uses a copy of the key because Spark moves partition columns
    out of the files; the files keep ``key`` itself. Dynamic partition overwrite
    leaves the folders of other symbols untouched.
    """
    part = "symbol_part"
    writer = (
        df.withColumn(part, F.col(key))
        .repartition(part)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(part)
    )
    if fmt == "csv":
        writer.option("header", True).option("encoding", "UTF-8").option("dateFormat", "yyyy-MM-dd").csv(path)
    else:
        writer.format(fmt).save(path)


def append_batches(df: DataFrame, path: str, batch_col: str, fmt: str = "parquet", header: bool = True) -> None:
    """Append rows to a dataset partitioned by ``batch_col`` (e.g. one batch per year)."""
    writer = df.write.mode("append").partitionBy(batch_col).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", header).option("dateFormat", "yyyy-MM-dd")
    writer.save(path)


def ensure_database(spark: SparkSession, name: str) -> None:
    """Create a database (schema) if it is missing."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")


def rebuild_tables(frames: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Recreate tables from ``frames``, by name, and return scans of them.

    Each is written to a folder of its own in its database's location, and only when
    every write has finished do the names lead to the new folders. So a failed run leaves
    the old tables as they were, and a frame may read the table that it replaces. Folders
    of replaced tables stay, so queries that still read them can finish.
    """
    written: dict[str, str] = {}
    try:
        for name, frame in frames.items():
            written[name] = _fresh_location(frame.sparkSession, name)
            frame.write.parquet(written[name])
    except BaseException:
        for name, path in written.items():
            delete_folder(frames[name].sparkSession, path)
        raise
    for name, frame in frames.items():
        frame.sparkSession.sql(f"DROP TABLE IF EXISTS {name}")
        frame.sparkSession.sql(f"CREATE TABLE {name} USING parquet LOCATION '{written[name]}'")
    return {name: frame.sparkSession.table(name) for name, frame in frames.items()}


def _fresh_location(spark: SparkSession, name: str) -> str:
    """A new folder for a table, in the location of its database."""
    database, _, table = name.rpartition(".")
    location = spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri
    return f"{location.rstrip('/')}/{table}-{uuid.uuid4().hex[:12]}"


def rebuild_table(df: DataFrame, name: str) -> DataFrame:
    """Recreate one table from ``df`` and return a scan of it; see ``rebuild_tables``."""
    return rebuild_tables({name: df})[name]


def append_table(df: DataFrame, name: str) -> None:
    """INSERT ... SELECT by column name with casts to the table's declared types."""
    spark = df.sparkSession
    target = spark.table(name).schema
    cast = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])
    cast.write.mode("append").insertInto(name)


def stage_table(df: DataFrame, name: str, eager: bool = True) -> DataFrame:
    """Materialise ``df`` once (reliable checkpoint) and expose it as a temp view.

    Reused by several later joins without recomputation, and the lineage is cut
    so a lost executor re-reads the checkpoint instead of recomputing the plan.
    """
    from marketlens.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    staged = df.checkpoint(eager=eager)
    staged.createOrReplaceTempView(name)
    return staged


def rename_table_column(spark: SparkSession, name: str, old: str, new: str, staging: str) -> DataFrame:
    """Rename a column of a stored Parquet table, keeping its name, rows and values.

    Parquet tables cannot rename columns in place, so the renamed data is first
    written to ``staging`` (cutting the read of the old table), then the table
    is replaced under the same name.
    """
    renamed = spark.table(name).withColumnRenamed(old, new)
    renamed.write.mode("overwrite").parquet(staging)
    fresh = spark.read.parquet(staging)
    return rebuild_table(fresh, name)
