"""Volatility index jobs: ISO transform, quarantine and the stored, renamed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import volatility as vo
from marketlens.sources import read_table
from marketlens.sources.sinks import rebuild_table, rename_table_column, write_csv


def volatility_history_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct index rows with ISO dates, canonical price names and open-to-close change."""
    return vo.transform_history(read_table(spark, tables_dir, "index_history"))


def write_volatility_history(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Save the transformed history as CSV with header and ISO dates."""
    write_csv(volatility_history_transform(spark, tables_dir), out_dir)


def index_history_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index rows set aside for an unreadable date or a missing price."""
    return vo.quarantine_history(read_table(spark, tables_dir, "index_history"))


def volatility_table_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transformed history as stored after renaming date → base_dt and close_price → closing_price."""
    return vo.renamed_history(volatility_history_transform(spark, tables_dir))


def store_and_rename_volatility(
    spark: SparkSession, tables_dir: str, table: str, staging_dir: str
) -> DataFrame:
    """Store the transformed history as ``table``, then rename its close column in place.

    Returns a scan of the table after the rename.
    """
    transformed = volatility_history_transform(spark, tables_dir).withColumnRenamed("date", "base_dt")
    rebuild_table(transformed, table)
    return rename_table_column(spark, table, "close_price", "closing_price", staging_dir)


# ----------------------------------------------------------------- oracle SQL

# NaN is tested through its text form: DuckDB may fold isnan() to false from Parquet statistics.
INDEX_CTE = """
rows_ AS (SELECT DISTINCT * FROM index_history),
t AS (
  SELECT series, date_text, try_strptime(date_text, '%m/%d/%Y')::DATE AS date,
    CASE WHEN lower(CAST(open AS VARCHAR)) = 'nan' THEN NULL ELSE open END AS open_price,
    CASE WHEN lower(CAST(high AS VARCHAR)) = 'nan' THEN NULL ELSE high END AS high_price,
    CASE WHEN lower(CAST(low AS VARCHAR)) = 'nan' THEN NULL ELSE low END AS low_price,
    CASE WHEN lower(CAST(close AS VARCHAR)) = 'nan' THEN NULL ELSE close END AS close_price
  FROM rows_
),
vt AS (
  SELECT series, date, open_price, high_price, low_price, close_price,
    CASE WHEN open_price <> 0 THEN printf('%.2f', (close_price - open_price) / open_price * 100) || '%' END AS change_percent
  FROM t WHERE date IS NOT NULL
)
"""

# Transformed index history.
VOLATILITY_HISTORY_TRANSFORM_SQL = "WITH " + INDEX_CTE + "SELECT * FROM vt"

# Renamed stored layout.
VOLATILITY_TABLE_RENAME_SQL = (
    "WITH " + INDEX_CTE
    + "SELECT series, date AS base_dt, open_price, high_price, low_price, close_price AS closing_price, change_percent FROM vt"
)

# Quarantined index rows.
INDEX_HISTORY_QUARANTINE_SQL = (
    "WITH " + INDEX_CTE + """
SELECT series, date_text, 'bad_date' AS reason FROM t WHERE date IS NULL
UNION ALL
SELECT series, date_text, 'missing_price' FROM rows_
WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR lower(CAST(open AS VARCHAR)) = 'nan' OR lower(CAST(high AS VARCHAR)) = 'nan' OR lower(CAST(low AS VARCHAR)) = 'nan' OR lower(CAST(close AS VARCHAR)) = 'nan'"""
)
