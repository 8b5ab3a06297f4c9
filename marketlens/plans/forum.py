"""Forum jobs: daily-thread selection, comment listings, cleaning, chunking,
sentiment labels, yearly collection and data-quality reports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions import utc_date_of_epoch
from marketlens.operators import forum as fo
from marketlens.operators.joins import next_date_match
from marketlens.operators.ranking import number_rows
from marketlens.operators.scoring import LexiconClassifier, score_chunks
from marketlens.operators.sentiment import positive_share
from marketlens.plans.quotes import EXPORT_LINES_CTE, QUOTE_HISTORY_UPSERT_SQL, daily_move_export, index_moves
from marketlens.session import checkpoint_dir, committed_folders, is_committed, new_run_dir
from marketlens.sources import read_table
from marketlens.sources.batches import read_batches


def _threads(spark, d):
    return read_table(spark, d, "forum_threads")


def _comments(spark, d):
    return read_table(spark, d, "forum_comments")


def daily_thread_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each forum's daily discussion thread per title, dated by creation time."""
    return fo.select_daily_threads(_threads(spark, tables_dir))


def thread_title_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily-looking titles that were not selected, with the reason."""
    threads = _threads(spark, tables_dir)
    return fo.audit_daily_titles(threads, fo.select_daily_threads(threads))


def thread_comment_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest non-stub version of each comment of the selected threads, ranked in listing order."""
    return fo.comment_listing(_comments(spark, tables_dir), daily_thread_selection(spark, tables_dir))


def thread_comment_cap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 300 comments of each selected daily thread."""
    return fo.capped_listing(_comments(spark, tables_dir), daily_thread_selection(spark, tables_dir))


def comment_text_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned text of the capped comments, with a lower-cased stored copy."""
    return fo.clean_comments(thread_comment_cap(spark, tables_dir))


def comment_text_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned comments cut into 512-character pieces."""
    return fo.chunk_comments(comment_text_clean(spark, tables_dir))


def comment_sentiment_scoring(spark: SparkSession, tables_dir: str, load_model=LexiconClassifier) -> DataFrame:
    """Every chunk scored by a text classifier as batch inference (label and score per chunk).

    ``load_model`` builds the classifier once per task; the default is the
    built-in lexicon classifier, to be replaced by a trained model.
    """
    return score_chunks(comment_text_chunks(spark, tables_dir), load_model)


def comment_vote_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One label per comment: positive when the mean chunk score is at least 0.5."""
    return fo.vote_labels(comment_text_clean(spark, tables_dir), mode="mean")


def comment_vote_labels_half_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One label per comment by the literal rule: sum of chunk scores halved, positive at 0.5."""
    return fo.vote_labels(comment_text_clean(spark, tables_dir), mode="half_sum")


def _capped_clean(spark: SparkSession, tables_dir: str):
    threads, comments = _threads(spark, tables_dir), _comments(spark, tables_dir)
    selected = fo.select_daily_threads(threads)
    cleaned = fo.clean_comments(fo.capped_listing(comments, selected), keep=["listing_rank"])
    return cleaned, selected


def collection_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The comments the daily collector gathers, without load time."""
    cleaned, selected = _capped_clean(spark, tables_dir)
    return fo.collection_rows(cleaned, selected)


def labelled_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collected comments with their voted label (comment_sentiment), in one pass."""
    cleaned, selected = _capped_clean(spark, tables_dir)
    voted = fo.vote_labels(cleaned, keep=["thread_id", "listing_rank", "comment_content"]).withColumnRenamed(
        "label", "comment_sentiment"
    )
    return fo.collection_rows(voted, selected, extra=["comment_sentiment"])


def forum_daily_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per forum and day: collected comments and the share voted positive."""
    return daily_share(labelled_rows(spark, tables_dir))


def daily_share(rows: DataFrame) -> DataFrame:
    """Per forum and day of labelled ``rows``: their number and the share voted positive."""
    counts = rows.groupBy("forum", "base_dt").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_if(F.col("comment_sentiment") == "positive").alias("_pos"),
        F.count("comment_sentiment").alias("_lab"),
    )
    return counts.select("forum", "base_dt", "comments", positive_share("_pos", "_lab").alias("positive_percentage"))


def voted_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every comment of the selected daily threads, however long the thread, with its
    voted label (comment_sentiment), creation time and the thread's forum and date."""
    selected = daily_thread_selection(spark, tables_dir)
    listed = fo.listed_comments(_comments(spark, tables_dir), selected, extra=["created_utc"])
    voted = fo.vote_labels(fo.clean_comments(listed, keep=["created_utc"]), keep=["thread_id", "created_utc"])
    labelled = voted.withColumnRenamed("label", "comment_sentiment")
    return labelled.join(selected.select("thread_id", "forum", "base_dt"), on="thread_id", how="inner")


def thread_sentiment_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per selected daily thread and UTC hour of comment creation (0-23): all its
    comments and the share voted positive, to see sentiment swing within a day."""
    hour = F.floor(F.pmod(F.col("created_utc"), F.lit(86400)) / 3600).cast("int").alias("comment_hour")
    counts = voted_comments(spark, tables_dir).groupBy("forum", "thread_id", "base_dt", hour).agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_if(F.col("comment_sentiment") == "positive").alias("_pos"),
        F.count("comment_sentiment").alias("_lab"),
    )
    return counts.select(
        "forum", "thread_id", "base_dt", "comment_hour", "comments", positive_share("_pos", "_lab").alias("positive_percentage")
    )


def daily_thread_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per selected thread: distinct comments, stubs, commenters and comment time range."""
    return fo.thread_activity(_comments(spark, tables_dir), daily_thread_selection(spark, tables_dir))


def orphan_comment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments whose thread is missing from the thread table, per missing thread."""
    return fo.orphan_comments(_comments(spark, tables_dir), _threads(spark, tables_dir))


def approx_daily_commenters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct commenters per forum and day of comment creation."""
    return fo.approx_commenters(_comments(spark, tables_dir), _threads(spark, tables_dir))


# ------------------------------------------------------------ yearly collection


# Where the collectors keep their rows: one folder per year of threads and batch.
BATCHES = "batch_year=*/batch=*"

COLLECTION_SCHEMA = T.StructType(
    [
        T.StructField("comment_id", T.LongType()),
        T.StructField("forum", T.StringType()),
        T.StructField("thread_id", T.LongType()),
        T.StructField("base_dt", T.DateType()),
        T.StructField("listing_rank", T.IntegerType()),
        T.StructField("comment_content", T.StringType()),
        T.StructField("load_dt", T.TimestampType()),
    ]
)


def _new_batches(rows: DataFrame, written: DataFrame, out_dir: str) -> Iterator[tuple[DataFrame, str]]:
    """What ``rows`` add to the dataset in ``out_dir``, as one batch and its folder per year.

    Rows are compared with the dataset comment by comment, so late comments of a written
    year form another batch of it, and rows that are there already are left out. They are
    checkpointed once, so each year's batch reads them instead of computing them again.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    fresh = fo.unseen_comments(rows, written, [F.col("listing_rank").asc()]).filter(F.col("batch_year").isNotNull()).checkpoint()
    # One small row per calendar year.
    for year in sorted(r[0] for r in fresh.select("batch_year").distinct().collect()):
        folder = f"{out_dir.rstrip('/')}/batch_year={year}"
        yield fresh.filter(F.col("batch_year") == year), f"{folder}/batch={len(committed_folders(spark, f'{folder}/batch=*')):06d}"


def collect_daily_comments(rows: DataFrame, out_dir: str, load_ts: dt.datetime | None = None) -> DataFrame:
    """Append the collected comments that the dataset in ``out_dir`` lacks, one batch per year.

    Batches written earlier never change. After a stop, a rerun adds what is missing: a
    year whose batch was not committed is written again, the others have nothing new.
    Rows are stamped with this run's load time. Returns the whole dataset.
    """
    spark = rows.sparkSession
    load_ts = load_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    for batch, folder in _new_batches(rows, read_batches(spark, out_dir, BATCHES, COLLECTION_SCHEMA), out_dir):
        batch.drop("batch_year").withColumn("load_dt", F.lit(load_ts).cast("timestamp")).write.mode("overwrite").parquet(folder)
    return read_batches(spark, out_dir, BATCHES, COLLECTION_SCHEMA)


def daily_comment_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the yearly comment collection into a fresh run folder and return what it wrote."""
    out = new_run_dir(spark, "daily_comment_collection")
    written = collect_daily_comments(collection_rows(spark, tables_dir), out)
    return written.select(
        "comment_id", "forum", "thread_id", "base_dt", "listing_rank", "comment_content",
        F.col("batch_year").cast("int").alias("batch_year"), "load_dt",
    )


LABELLED_FILE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("load_dt", T.TimestampType()),
        T.StructField("base_dt", T.DateType()),
        T.StructField("comment_content", T.StringType()),
        T.StructField("comment_sentiment", T.StringType()),
        T.StructField("comment_id", T.LongType()),
        T.StructField("thread_id", T.LongType()),
    ]
)

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    # NULL is written as \N so that empty comment text reads back as '' (a
    # comment whose whole text is \N would read back as NULL).
    "nullValue": "\\N",
}


def read_labelled_collection(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read back the labelled comment CSV batches with their declared schema."""
    return read_batches(spark, out_dir, BATCHES, LABELLED_FILE_SCHEMA, "csv", CSV_OPTIONS)


def collect_labelled_comments(rows: DataFrame, out_dir: str, load_ts: dt.datetime | None = None) -> DataFrame:
    """Append labelled comments that the dataset lacks as CSV batches with a header, one per year.

    ``rows`` are collected comments with their label in ``comment_sentiment``. Ids run
    1..n without gaps over all rows ever written: each batch continues after the largest
    id in the dataset, whichever year it belongs to. Otherwise like ``collect_daily_comments``.
    """
    spark = rows.sparkSession
    load_ts = load_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    for batch, folder in _new_batches(rows, read_labelled_collection(spark, out_dir), out_dir):
        largest = read_labelled_collection(spark, out_dir).agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
        order = [F.col("base_dt"), F.col("thread_id"), F.col("listing_rank"), F.col("comment_id")]
        out = number_rows(batch, order, name="_seq").select(
            (F.col("_seq") + F.lit(largest)).alias("id"),
            F.lit(load_ts).cast("timestamp").alias("load_dt"),
            "base_dt",
            "comment_content",
            "comment_sentiment",
            "comment_id",
            "thread_id",
        )
        out.write.mode("overwrite").options(**CSV_OPTIONS).csv(folder)
    return read_labelled_collection(spark, out_dir)


def labelled_comment_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole collector (select, cap, clean, score, vote, append) and return its rows."""
    out = new_run_dir(spark, "labelled_comment_collection")
    written = collect_labelled_comments(labelled_rows(spark, tables_dir), out)
    return written.select(
        "id", "load_dt", "base_dt", "comment_content", "comment_sentiment", "comment_id",
        F.col("batch_year").cast("int").alias("batch_year"),
    )


INCREMENT_SCHEMA = T.StructType([f for f in COLLECTION_SCHEMA.fields if f.name in ("comment_id", "thread_id", "base_dt", "comment_content")])


def collect_increment(threads: DataFrame, comments: DataFrame, out_dir: str, run_year: int) -> DataFrame:
    """Add the comments known by the end of ``run_year`` that no earlier run collected.

    Each run is one batch, partitioned by the year of its threads: late comments for past
    years are added beside the older batches, which never change. A finished run is not
    repeated; one that was stopped starts over. Returns the whole dataset.
    """
    spark = comments.sparkSession
    stored = lambda: read_batches(spark, out_dir, "run_year=*", INCREMENT_SCHEMA)
    folder = f"{out_dir.rstrip('/')}/run_year={run_year}"
    if not is_committed(spark, folder):
        selected = fo.select_daily_threads(threads)
        known = comments.filter(_fetch_year() <= run_year)
        fresh = fo.unseen_comments(fo.listed_comments(known, selected), stored(), fo.listing_order())
        rows = fo.clean_comments(fresh).join(selected.select("thread_id", "base_dt"), on="thread_id")
        batch = rows.select("comment_id", "thread_id", "base_dt", "comment_content", F.year("base_dt").alias("batch_year"))
        batch.write.mode("overwrite").partitionBy("batch_year").parquet(folder)
    return stored()


def _fetch_year() -> Column:
    return F.year(utc_date_of_epoch(F.unix_seconds("fetched_at")))


def incremental_comment_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the collector once per year of crawling, oldest first, and return the dataset it built."""
    threads, comments = _threads(spark, tables_dir), _comments(spark, tables_dir)
    out = new_run_dir(spark, "incremental_comment_collection")
    # One small row per calendar year.
    for year in sorted(r[0] for r in comments.select(_fetch_year()).distinct().collect()):
        collect_increment(threads, comments, out, year)
    columns = ["comment_id", "thread_id", "base_dt", "comment_content"]
    dataset = read_batches(spark, out, "run_year=*", INCREMENT_SCHEMA)
    run_year = F.col("run_year").cast("int") if "run_year" in dataset.columns else F.lit(None).cast("int")
    return dataset.select(*columns, run_year.alias("run_year"))


def _latest_comments(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Every crawled comment, whatever its thread, in its latest version; stubs are left out."""
    return fo.latest_versions(_comments(spark, tables_dir), ("comment_id", "body", *columns)).filter(F.col("body").isNotNull())


def company_mention_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company and day, the comments that name it by its ticker (mentions) and the positive ones (positive)."""
    listings = fo.company_listings(read_table(spark, tables_dir, "statement_payloads"))
    mentions = fo.listing_mentions(_latest_comments(spark, tables_dir, "created_utc"), listings)
    days = mentions.groupBy("symbols", "base_dt").agg(F.count(F.lit(1)).alias("mentions"), F.count_if(F.col("label") == "positive").alias("positive"))
    return days.join(listings, "symbols").select("company_name", "base_dt", "mentions", "positive")


def ticker_mention_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the companies that comments name by their ticker: how often, how positively,
    and how their shares moved."""
    days = company_mention_days(spark, tables_dir).withColumn("_name", F.lower("company_name"))
    moves = daily_move_export(spark, tables_dir).select(F.col("company_name").alias("_name"), F.col("base_date").alias("base_dt"), "fluctuation_value")
    moved = days.join(moves, on=["_name", "base_dt"], how="left")
    return moved.select("company_name", "base_dt", "mentions", positive_share("positive", "mentions").alias("positive_percentage"), "fluctuation_value")


def commenter_track_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each commenter's mood called the composite index's next move right.

    Calls are counted per author and day before they meet the market; a day's next
    trading day is looked up once for all comments of that day. The days come from the
    crawled comments, so no comment is scored twice.
    """
    days = _comments(spark, tables_dir).select(utc_date_of_epoch("created_utc").alias("base_dt")).distinct()
    comments = _latest_comments(spark, tables_dir, "author", "created_utc").filter(F.col("author").isNotNull())
    calls = fo.market_calls(comments).groupBy("author", "base_dt").agg(F.count(F.lit(1)).alias("_all"), F.count_if(F.col("call") == 1).alias("_up"))
    days = next_date_match(days, "base_dt", index_moves(spark, tables_dir), "base_date", ["fluctuation_value"])
    move = F.col("fluctuation_value")
    right = F.when(move > 0, F.col("_up")).when(move < 0, F.col("_all") - F.col("_up")).otherwise(0)
    record = calls.join(days, on="base_dt").groupBy("author").agg(F.sum("_all").alias("calls"), F.sum(right).alias("right_calls"))
    return record.select("author", "calls", "right_calls", positive_share("right_calls", "calls").alias("right_percentage"))


def forum_trending_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty words whose use in comments rose most each week."""
    written = _latest_comments(spark, tables_dir, "created_utc").filter(~F.col("body").isin("[deleted]", "[removed]"))
    return fo.weekly_words(written)


# ----------------------------------------------------------------- oracle SQL

_TITLE_RE = "Daily Discussion Thread for (" + "|".join(fo.MONTHS) + ") ([0-9]{1,2}), (2023|2024)"
_MONTH_LIST = "[" + ", ".join(f"'{m}'" for m in fo.MONTHS) + "]"
_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
_POS = ", ".join(f"'{w}'" for w in fo.POSITIVE_WORDS)
_NEG = ", ".join(f"'{w}'" for w in fo.NEGATIVE_WORDS)

FORUM_CTE = f"""
th AS (
  SELECT *, regexp_full_match(title, '{_TITLE_RE}') AS form,
    CASE WHEN regexp_full_match(title, '{_TITLE_RE}') THEN try_strptime(
      regexp_extract(title, '{_TITLE_RE}', 3) || '-' ||
      lpad(CAST(list_position({_MONTH_LIST}, regexp_extract(title, '{_TITLE_RE}', 1)) AS VARCHAR), 2, '0') || '-' ||
      lpad(regexp_extract(title, '{_TITLE_RE}', 2), 2, '0'), '%Y-%m-%d')::DATE END AS title_date
  FROM forum_threads
),
sel AS (
  SELECT forum, title, thread_id, title_date, DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER) AS base_dt, created_utc
  FROM (SELECT *, row_number() OVER (PARTITION BY forum, title ORDER BY created_utc, thread_id) AS rn FROM th WHERE title_date IS NOT NULL)
  WHERE rn = 1
),
vers AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY fetched_at DESC, score DESC, body ASC NULLS FIRST) AS vrn
    FROM forum_comments WHERE thread_id IN (SELECT thread_id FROM sel)
  ) WHERE vrn = 1
),
listing AS (
  SELECT comment_id, thread_id, position,
    CAST(row_number() OVER (PARTITION BY thread_id ORDER BY position, comment_id) AS INTEGER) AS listing_rank, body
  FROM vers WHERE body IS NOT NULL
),
cap AS (SELECT * FROM listing WHERE listing_rank <= 300),
clean AS (
  SELECT comment_id, thread_id,
    replace(replace(replace(replace(body, chr(10), ' '), chr(13), ' '), '|', ' '), ',', '') AS clean_text
  FROM cap
),
chunks AS (
  SELECT comment_id, CAST(i AS INTEGER) AS chunk_no, substring(clean_text, i * 512 + 1, 512) AS chunk_text
  FROM (SELECT *, unnest(range(CAST(ceil(length(clean_text) / 512.0) AS BIGINT))) AS i FROM clean)
),
scored AS (
  SELECT comment_id, chunk_no,
    (len(list_filter(string_split_regex(lower(chunk_text), '{_WS}'), lambda t: t IN ({_POS}))) + 1.0) /
    (len(list_filter(string_split_regex(lower(chunk_text), '{_WS}'), lambda t: t IN ({_POS}, {_NEG}))) + 2.0) AS score
  FROM chunks
),
votes AS (
  SELECT c.comment_id, CAST(count(s.score) AS INTEGER) AS n_chunks, avg(s.score) AS mean_score, sum(s.score) / 2 AS half_sum
  FROM clean c LEFT JOIN scored s ON s.comment_id = c.comment_id GROUP BY c.comment_id
)
"""

# The same with every listed comment.
ALL_COMMENTS_CTE = FORUM_CTE.replace(" WHERE listing_rank <= 300", "")

# Selected daily threads.
DAILY_THREAD_SELECTION_SQL = "WITH " + FORUM_CTE + "SELECT * FROM sel"

# Title audit.
THREAD_TITLE_AUDIT_SQL = (
    "WITH " + FORUM_CTE + """
SELECT thread_id, forum, title,
  CASE WHEN form AND title_date IS NULL THEN 'impossible_date' WHEN form THEN 'repost' ELSE 'malformed' END AS reason
FROM th WHERE starts_with(lower(title), 'daily discussion thread for ') AND thread_id NOT IN (SELECT thread_id FROM sel)"""
)

# Listing of the selected threads.
THREAD_COMMENT_LISTING_SQL = "WITH " + FORUM_CTE + "SELECT * FROM listing"

# First 300 per thread.
THREAD_COMMENT_CAP_SQL = "WITH " + FORUM_CTE + "SELECT * FROM cap"

# Cleaned text.
COMMENT_TEXT_CLEAN_SQL = "WITH " + FORUM_CTE + "SELECT comment_id, thread_id, clean_text, lower(clean_text) AS comment_content FROM clean"

# 512-character pieces.
COMMENT_TEXT_CHUNKS_SQL = (
    "WITH " + FORUM_CTE + "SELECT comment_id, chunk_no, chunk_text, CAST(length(chunk_text) AS INTEGER) AS chunk_chars FROM chunks"
)

# Mean vote.
COMMENT_VOTE_LABELS_SQL = (
    "WITH " + FORUM_CTE + """
SELECT comment_id, n_chunks, mean_score,
  CASE WHEN mean_score >= 0.5 THEN 'positive' WHEN mean_score IS NOT NULL THEN 'negative' END AS label FROM votes"""
)

# Half-sum vote.
COMMENT_VOTE_LABELS_HALF_SUM_SQL = (
    "WITH " + FORUM_CTE + """
SELECT comment_id, n_chunks, half_sum,
  CASE WHEN half_sum >= 0.5 THEN 'positive' WHEN half_sum IS NOT NULL THEN 'negative' END AS label FROM votes"""
)

# Forum daily sentiment from voted labels.
FORUM_DAILY_SENTIMENT_SQL = (
    "WITH " + FORUM_CTE + """,
rows_ AS (
  SELECT s.forum, s.base_dt, CASE WHEN v.mean_score >= 0.5 THEN 'positive' WHEN v.mean_score IS NOT NULL THEN 'negative' END AS label
  FROM clean c JOIN sel s ON s.thread_id = c.thread_id JOIN votes v ON v.comment_id = c.comment_id
)
SELECT forum, base_dt, count(*) AS comments,
  CASE WHEN count(label) > 0 THEN
    CAST((count(*) FILTER (WHERE label = 'positive') * 20000 + count(label)) // (2 * count(label)) AS DECIMAL(20,0)) / 100
  END::DECIMAL(5,2) AS positive_percentage
FROM rows_ GROUP BY forum, base_dt"""
)

# Activity per selected thread.
DAILY_THREAD_ACTIVITY_SQL = (
    "WITH " + FORUM_CTE + """,
allv AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY fetched_at DESC, score DESC, body ASC NULLS FIRST) AS arn
    FROM forum_comments WHERE thread_id IN (SELECT thread_id FROM sel)
  ) WHERE arn = 1
),
cnt AS (
  SELECT thread_id, count(*) AS comments, count(*) FILTER (WHERE body IS NULL) AS stubs, count(DISTINCT author) AS authors
  FROM allv GROUP BY 1
),
tm AS (SELECT thread_id, min(created_utc) AS f, max(created_utc) AS l FROM forum_comments GROUP BY 1)
SELECT s.thread_id, s.forum, s.base_dt, coalesce(c.comments, 0) AS comments, coalesce(c.stubs, 0) AS stubs,
  coalesce(c.authors, 0) AS authors, tm.f AS first_comment_utc, tm.l AS last_comment_utc
FROM sel s LEFT JOIN cnt c ON c.thread_id = s.thread_id LEFT JOIN tm ON tm.thread_id = s.thread_id"""
)

# Comments whose thread is missing.
ORPHAN_COMMENT_REPORT_SQL = """
SELECT thread_id, count(*) AS row_count, count(DISTINCT comment_id) AS comments,
  min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM forum_comments WHERE thread_id NOT IN (SELECT thread_id FROM forum_threads) GROUP BY thread_id"""

# Positive share per thread and hour of comment creation.
THREAD_SENTIMENT_BY_HOUR_SQL = (
    "WITH " + ALL_COMMENTS_CTE + """,
r AS (
  SELECT s.forum, s.thread_id, s.base_dt, CAST(floor((v.created_utc % 86400 + 86400) % 86400 / 3600) AS INTEGER) AS comment_hour,
    CASE WHEN vo.mean_score >= 0.5 THEN 'positive' WHEN vo.mean_score IS NOT NULL THEN 'negative' END AS label
  FROM cap c JOIN vers v ON v.comment_id = c.comment_id JOIN sel s ON s.thread_id = c.thread_id
  JOIN votes vo ON vo.comment_id = c.comment_id
)
SELECT forum, thread_id, base_dt, comment_hour, count(*) AS comments,
  CASE WHEN count(label) > 0 THEN
    CAST((count(*) FILTER (WHERE label = 'positive') * 20000 + count(label)) // (2 * count(label)) AS DECIMAL(20,0)) / 100
  END::DECIMAL(5,2) AS positive_percentage
FROM r GROUP BY 1, 2, 3, 4"""
)

_ALL_VERSIONS_CTE = FORUM_CTE.replace("WHERE thread_id IN (SELECT thread_id FROM sel)", "").replace(" WHERE listing_rank <= 300", "")

# Companies named by ticker, per day.
COMPANY_MENTION_DAYS_SQL = (
    "WITH " + _ALL_VERSIONS_CTE + """,
tags AS (SELECT comment_id, unnest(list_distinct(list_transform(regexp_extract_all(body, '\\$([A-Za-z]+)', 1), lambda t: upper(t)))) AS tag FROM cap),
named AS (SELECT DISTINCT t.comment_id, p.company_name FROM tags t JOIN statement_payloads p ON upper(p.symbol) = t.tag)
SELECT n.company_name, DATE '1970-01-01' + CAST(floor(v.created_utc / 86400) AS INTEGER) AS base_dt,
  count(*) AS mentions, count(*) FILTER (WHERE vo.mean_score >= 0.5) AS positive
FROM named n JOIN vers v ON v.comment_id = n.comment_id JOIN votes vo ON vo.comment_id = n.comment_id GROUP BY 1, 2"""
)

# The same with the day's share price move.
TICKER_MENTION_SENTIMENT_SQL = (
    "WITH " + EXPORT_LINES_CTE + ", days AS (" + COMPANY_MENTION_DAYS_SQL + """)
SELECT d.company_name, d.base_dt, d.mentions,
  (CAST((positive * 20000 + mentions) // (2 * mentions) AS DECIMAL(20,0)) / 100)::DECIMAL(5,2) AS positive_percentage, m.fluctuation_value
FROM days d LEFT JOIN moves m ON m.company_name = lower(d.company_name) AND m.base_date = d.base_dt"""
)

# Each commenter's right calls of the composite index's next move.
COMMENTER_TRACK_RECORD_SQL = (
    "WITH " + _ALL_VERSIONS_CTE + ", h AS (" + QUOTE_HISTORY_UPSERT_SQL + """),
td AS (SELECT base_dt, fluctuation_value AS f FROM h WHERE symbol = 'usxc' AND fluctuation_value IS NOT NULL),
c AS (
  SELECT v.author, DATE '1970-01-01' + CAST(floor(v.created_utc / 86400) AS INTEGER) AS d, sign(round(o.mean_score, 9) - 0.5) AS call
  FROM votes o JOIN vers v ON v.comment_id = o.comment_id WHERE v.author IS NOT NULL AND round(o.mean_score, 9) <> 0.5
),
j AS (SELECT c.author, c.call, td.f FROM c ASOF JOIN td ON td.base_dt > c.d)
SELECT author, count(*) AS calls, count(*) FILTER (WHERE sign(f) = call) AS right_calls,
  (CAST((count(*) FILTER (WHERE sign(f) = call) * 20000 + count(*)) // (2 * count(*)) AS DECIMAL(20,0)) / 100)::DECIMAL(5,2) AS right_percentage
FROM j GROUP BY author"""
)

# Words whose share of comments rose most.
FORUM_TRENDING_WORDS_SQL = (
    "WITH " + _ALL_VERSIONS_CTE + r""",
k AS (
  SELECT v.comment_id, CAST(date_trunc('week', DATE '1970-01-01' + CAST(floor(v.created_utc / 86400) AS INTEGER)) AS DATE) AS w, v.body
  FROM vers v WHERE v.body IS NOT NULL AND v.body NOT IN ('[deleted]', '[removed]')
),
n AS (SELECT w, count(*) AS n FROM k GROUP BY 1),
t AS (SELECT w, unnest(list_distinct(regexp_extract_all(lower(body), '\p{L}+'))) AS word FROM k),
a AS (SELECT w, word, count(*) AS a FROM t GROUP BY 1, 2),
s AS (
  SELECT a.w, a.word, a.a, coalesce(b.a, 0) AS b, n.n, m.n AS m, (a.a + coalesce(b.a, 0))::DOUBLE / (n.n + m.n) AS p
  FROM a JOIN n ON n.w = a.w JOIN n m ON m.w = a.w - 7 LEFT JOIN a b ON b.w = a.w - 7 AND b.word = a.word
),
z AS (SELECT *, CASE WHEN p < 1 THEN round((a / n - b / m) / sqrt(p * (1 - p) * (1 / n + 1 / m)), 6) END AS score FROM s)
SELECT w AS week_start, CAST(row_number() OVER (PARTITION BY w ORDER BY score DESC, word) AS INTEGER) AS word_rank, word, a AS comments, b AS previous_comments, score
FROM z WHERE score > 0 QUALIFY word_rank <= 20"""
)
