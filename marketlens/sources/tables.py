"""The landed Parquet tables of the market-data project, read by name.

Only the columns a job selects are read: Parquet scans prune columns and push
filters down, so the readers return the plain scan and let Catalyst trim it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "quote_exports",
    "market_exports",
    "usd_rates",
    "index_history",
    "statement_payloads",
    "forum_threads",
    "forum_comments",
    "labelled_comments",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))
