"""The raw schema: one typed table per source, from which the analytics tables start."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.quotes import TYPED_QUOTE_LOAD_SQL, typed_quote_load
from marketlens.plans.sentiment import LABELLED_COMMENT_LOAD_SQL, labelled_comment_load
from marketlens.plans.volatility import VOLATILITY_TABLE_RENAME_SQL, volatility_table_rename
from marketlens.sources.sinks import ensure_database, rebuild_tables

# Tables that hold one market-wide quote series each, and its symbol.
SERIES_TABLES = {"ust2y": "ust2y=x", "ust10y": "ust10y=x", "usxi": "usxi", "usxc": "usxc", "usxb": "usxb"}
RAW_SCHEMA = "raw_data"


def rebuild_series(spark: SparkSession, tables_dir: str, database: str = RAW_SCHEMA) -> dict[str, DataFrame]:
    """Recreate the five typed series tables; returns scans of them by table name."""
    return _rebuild(spark, _series(spark, tables_dir), database)


def _series(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    typed = typed_quote_load(spark, tables_dir, equities=False)
    return {name: typed.filter(F.col("symbol") == symbol) for name, symbol in SERIES_TABLES.items()}


def _rebuild(spark: SparkSession, frames: dict[str, DataFrame], database: str) -> dict[str, DataFrame]:
    ensure_database(spark, database)
    stored = rebuild_tables({f"{database}.{name}": frame for name, frame in frames.items()})
    return {name: stored[f"{database}.{name}"] for name in frames}


def raw_schema_rebuild(spark: SparkSession, tables_dir: str, database: str = RAW_SCHEMA) -> DataFrame:
    """Recreate all seven raw tables and report the rows and dates that each now holds.

    The new tables replace the old ones only after all are written, so a failed run
    leaves the schema as it was.
    """
    frames = _series(spark, tables_dir)
    frames["volatility"] = volatility_table_rename(spark, tables_dir)
    frames["comments"] = labelled_comment_load(spark, tables_dir)
    reports = [
        table.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"), F.min("base_dt").alias("first_dt"), F.max("base_dt").alias("last_dt"))
        for name, table in _rebuild(spark, frames, database).items()
    ]
    return reduce(DataFrame.unionByName, reports)


# ----------------------------------------------------------------- oracle SQL

# Rows and dates of each raw table.
RAW_SCHEMA_REBUILD_SQL = " UNION ALL ".join(
    [
        f"SELECT '{name}' AS table_name, count(*) AS row_count, min(base_dt) AS first_dt, max(base_dt) AS last_dt FROM ({TYPED_QUOTE_LOAD_SQL}) WHERE symbol = '{symbol}'"
        for name, symbol in SERIES_TABLES.items()
    ]
    + [f"SELECT 'volatility', count(*), min(base_dt), max(base_dt) FROM ({VOLATILITY_TABLE_RENAME_SQL})"]
    + [f"SELECT 'comments', count(*), min(base_dt), max(base_dt) FROM ({LABELLED_COMMENT_LOAD_SQL})"]
)
