"""Labelled-comment jobs: typed load, daily positive share, preview and ids."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import sentiment as se
from marketlens.operators.classifier import accuracy_report, fit_sentiment, score_sentiment
from marketlens.operators.tables import preview
from marketlens.session import new_run_dir
from marketlens.sources import read_table
from marketlens.sources.sinks import append_table, ensure_database, write_csv


def labelled_comment_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appended labelled-comment lines as a typed table (loadable lines only)."""
    return se.load_labelled(read_table(spark, tables_dir, "labelled_comments"))


def load_labelled_comments(
    spark: SparkSession, tables_dir: str, table: str, quarantine_dir: str, database: str = "raw_data"
) -> DataFrame:
    """Append the loadable lines to ``table`` (created if missing) and write the
    unreadable lines, as read, to ``quarantine_dir``. Repeated loads accumulate."""
    lines = read_table(spark, tables_dir, "labelled_comments")
    ensure_database(spark, database)
    name = f"{database}.{table}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (id BIGINT, load_dt TIMESTAMP_NTZ, base_dt DATE, "
        "comment_content STRING, comment_sentiment STRING) USING parquet"
    )
    append_table(se.load_labelled(lines), name)
    se.quarantined_labelled(lines).write.mode("append").parquet(quarantine_dir)
    return spark.table(name)


def daily_positive_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: percentage of labelled comments that are positive."""
    return se.daily_positive_share(labelled_comment_load(spark, tables_dir))


def daily_share_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` days of the daily share, in date order."""
    return preview(daily_positive_share(spark, tables_dir), ["base_dt"], n)


def labelled_comment_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded comments with surrogate ids 1..n in date order."""
    return se.number_labelled(labelled_comment_load(spark, tables_dir))


TRAINING_YEAR, TEST_YEAR = 2023, 2024


def sentiment_classifier_training(
    spark: SparkSession, tables_dir: str, model_dir: str | None = None, report_dir: str | None = None
) -> DataFrame:
    """Train a classifier on one year's labelled comments and score the next year's new texts.

    The model is stored in ``model_dir`` (else a new run folder), from where
    ``PipelineModel.load`` reads it for scoring. With ``report_dir``, the accuracy on the
    test year is written there beside that of always naming the commoner label.
    """
    labelled = labelled_comment_load(spark, tables_dir).filter(F.col("comment_sentiment").isin("positive", "negative"))
    train, test = (labelled.filter(F.year("base_dt") == year) for year in (TRAINING_YEAR, TEST_YEAR))
    model = fit_sentiment(train)
    if model is not None:
        path = model_dir or new_run_dir(spark, "sentiment_classifier")
        model.write().overwrite().save(path)
        model = PipelineModel.load(path)
    unseen = test.join(train.select("comment_content"), "comment_content", "left_anti")
    if report_dir is not None:
        write_csv(accuracy_report(score_sentiment(unseen, model)), report_dir, single_file=True)
    return score_sentiment(unseen.select("comment_content").distinct(), model)


# ----------------------------------------------------------------- oracle SQL

LABELLED_CTE = r"""
ll AS (
  SELECT TRY_CAST(id_text AS BIGINT) AS id,
    CASE WHEN regexp_full_match(load_dt_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
         THEN TRY_CAST(replace(load_dt_text, 'T', ' ') AS TIMESTAMP) END AS load_dt,
    coalesce(try_strptime(base_dt_text, '%Y-%m-%d'), try_strptime(base_dt_text, '%m/%d/%Y'),
             try_strptime(base_dt_text, '%Y/%m/%d'), try_strptime(base_dt_text, '%Y%m%d'))::DATE AS base_dt,
    comment_content, comment_sentiment
  FROM labelled_comments
),
loaded AS (SELECT * FROM ll WHERE id IS NOT NULL AND load_dt IS NOT NULL AND base_dt IS NOT NULL),
share AS (
  SELECT base_dt,
    CASE WHEN count(comment_sentiment) > 0 THEN
      CAST((count(*) FILTER (WHERE comment_sentiment = 'positive') * 20000 + count(comment_sentiment)) // (2 * count(comment_sentiment)) AS DECIMAL(20,0)) / 100
    END::DECIMAL(5,2) AS positive_percentage
  FROM loaded GROUP BY base_dt
)
"""

# Typed load of the appended lines.
LABELLED_COMMENT_LOAD_SQL = "WITH " + LABELLED_CTE + "SELECT id, load_dt, base_dt, comment_content, comment_sentiment FROM loaded"

# Daily positive share.
DAILY_POSITIVE_SHARE_SQL = "WITH " + LABELLED_CTE + "SELECT * FROM share"

# First ten days.
DAILY_SHARE_PREVIEW_SQL = "WITH " + LABELLED_CTE + "SELECT * FROM share ORDER BY base_dt LIMIT 10"

# Surrogate ids in date order.
LABELLED_COMMENT_IDS_SQL = (
    "WITH " + LABELLED_CTE + """
SELECT row_number() OVER (ORDER BY base_dt, id, load_dt, comment_content, comment_sentiment NULLS FIRST) AS row_id,
  base_dt, id, comment_content, comment_sentiment FROM loaded"""
)
