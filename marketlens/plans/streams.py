"""Streaming jobs over the landed tables, run to completion (available-now trigger)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans.quotes import USD_PRICE_EXPORT_SQL
from marketlens.plans.sentiment import DAILY_POSITIVE_SHARE_SQL
from marketlens.session import new_run_dir
from marketlens.sources import read_table
from marketlens.streaming import ingest


def streaming_quote_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream both export tables into the USD price table and return the final table."""
    run = new_run_dir(spark, "streaming_quote_ingest")
    lines = ingest.table_stream(spark, tables_dir, "quote_exports").unionByName(
        ingest.table_stream(spark, tables_dir, "market_exports")
    )
    ingest.ingest_quotes(lines, read_table(spark, tables_dir, "usd_rates"), f"{run}/prices", f"{run}/checkpoint")
    return ingest.read_price_table(spark, f"{run}/prices")


def streaming_comment_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream crawled comment versions into the latest-version table and return it."""
    run = new_run_dir(spark, "streaming_comment_ingest")
    comments = ingest.table_stream(spark, tables_dir, "forum_comments")
    ingest.ingest_comments(comments, f"{run}/comments", f"{run}/checkpoint")
    return ingest.read_comment_table(spark, f"{run}/comments", read_table(spark, tables_dir, "forum_comments").schema)


def streaming_daily_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream labelled-comment lines into per-day counts and return the daily share."""
    run = new_run_dir(spark, "streaming_daily_sentiment")
    lines = ingest.table_stream(spark, tables_dir, "labelled_comments")
    ingest.ingest_daily_sentiment(lines, f"{run}/counts", f"{run}/checkpoint")
    return ingest.read_daily_share(spark, f"{run}/counts")


# ----------------------------------------------------------------- oracle SQL
# The streams end equal to their batch jobs, so the batch oracles state them.

STREAMING_QUOTE_INGEST_SQL = USD_PRICE_EXPORT_SQL
STREAMING_DAILY_SENTIMENT_SQL = DAILY_POSITIVE_SHARE_SQL
STREAMING_COMMENT_INGEST_SQL = """
SELECT comment_id, thread_id, parent_id, position, author, body, score, created_utc, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY fetched_at DESC, score DESC, body ASC NULLS FIRST) AS rn
  FROM forum_comments
) WHERE rn = 1"""
