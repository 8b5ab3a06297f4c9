"""Streaming ingests end equal to the batch jobs; resumable jobs neither repeat nor lose rows."""

import glob
import os


from pyspark.sql import functions as F

from marketlens.operators import forum as fo
from marketlens.operators import quotes as q
from marketlens.operators import sentiment as se
from marketlens.plans import forum as forum_plans
from marketlens.plans import refresh
from marketlens.sources import read_table
from marketlens.streaming import ingest
from marketlens.streaming.partitioned import hash_bucket, read_table as read_upserted, upsert


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _split(df, folder, prefix, parts, seed):
    """Write ``df`` as ``parts`` files in a random split; returns their paths in write order."""
    pieces = df.randomSplit([1.0] * parts, seed=seed)
    paths = []
    for i, p in enumerate(pieces):
        path = f"{folder}/{prefix}{i}.parquet"
        p.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_quote_stream_equals_batch_with_restart(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    lines = q.quote_lines(read_table(spark, d, "quote_exports"), read_table(spark, d, "market_exports"))
    rates = read_table(spark, d, "usd_rates")
    src = f"{scratch}/src"
    # A better line (line 0) for an existing symbol and date arrives in the last file.
    best = lines.orderBy("file_name", "line_no").limit(1).withColumn("line_no", F.lit(0)).withColumn("close_text", F.lit("1.23"))
    _split(lines, src, "part_a", 3, seed=1)
    schema = lines.schema
    stream = ingest.file_stream(spark, f"{src}/part_*", "*.parquet", schema, max_files=1)
    ingest.ingest_quotes(stream, rates, f"{scratch}/prices", f"{scratch}/ckpt")
    best.coalesce(1).write.parquet(f"{src}/part_z.parquet")
    stream = ingest.file_stream(spark, f"{src}/part_*", "*.parquet", schema, max_files=1)
    ingest.ingest_quotes(stream, rates, f"{scratch}/prices", f"{scratch}/ckpt")
    got = ingest.read_price_table(spark, f"{scratch}/prices")
    want = q.usd_prices(lines.unionByName(best), rates)
    assert _rows(got) == _rows(want)


def test_comment_stream_keeps_latest_version(spark, data_root, scratch):
    d = f"{data_root}/odd"
    comments = read_table(spark, d, "forum_comments")
    _split(comments, f"{scratch}/src", "c", 4, seed=2)
    stream = ingest.file_stream(spark, f"{scratch}/src/c*", "*.parquet", comments.schema, max_files=1)
    ingest.ingest_comments(stream, f"{scratch}/t", f"{scratch}/ckpt")
    got = ingest.read_comment_table(spark, f"{scratch}/t", comments.schema)
    assert _rows(got) == _rows(fo.latest_versions(comments))


def test_sentiment_stream_equals_batch(spark, data_root, scratch):
    d = f"{data_root}/odd"
    lines = read_table(spark, d, "labelled_comments")
    _split(lines, f"{scratch}/src", "l", 3, seed=3)
    stream = ingest.file_stream(spark, f"{scratch}/src/l*", "*.parquet", lines.schema, max_files=1)
    ingest.ingest_daily_sentiment(stream, f"{scratch}/t", f"{scratch}/ckpt")
    got = ingest.read_daily_share(spark, f"{scratch}/t")
    assert _rows(got) == _rows(se.daily_positive_share(se.load_labelled(lines)))


def test_partitioned_upsert_touches_only_its_buckets_and_replays_safely(spark, scratch):
    root = f"{scratch}/t"
    merge = lambda cur, upd: cur.join(upd.select("k"), "k", "left_anti").unionByName(upd)
    bucket = lambda df: F.col("k") % 4
    a = spark.createDataFrame([(k, "a") for k in range(8)], "k int, v string")
    b = spark.createDataFrame([(1, "b"), (5, "b"), (9, "b")], "k int, v string")
    upsert(a, root, bucket, merge)
    before = {p: os.path.getmtime(p) for p in glob.glob(f"{root}/bucket=*")}
    upsert(b, root, bucket, merge)
    upsert(b, root, bucket, merge)  # replay after a restart
    after = {p: os.path.getmtime(p) for p in glob.glob(f"{root}/bucket=*")}
    assert _rows(read_upserted(spark, root)) == sorted([(k, "b" if k in (1, 5) else "a") for k in range(8)] + [(9, "b")])
    untouched = [p for p in before if not p.endswith("bucket=1")]
    assert all(before[p] == after[p] for p in untouched)


def test_collection_resumes_without_repeats(spark, data_root, scratch):
    d = f"{data_root}/sf0.01"
    rows = forum_plans.collection_rows(spark, d)
    out = f"{scratch}/collected"
    first_year = min(r[0] for r in rows.select("batch_year").distinct().collect())
    # A first run that stopped after its first yearly batch.
    forum_plans.collect_daily_comments(rows.filter(F.col("batch_year") == first_year), out)
    written = forum_plans.collect_daily_comments(rows, out)
    ids = [r.comment_id for r in written.select("comment_id").collect()]
    assert len(ids) == len(set(ids)) == rows.count()
    assert written.select("load_dt").distinct().count() == 2


def test_labelled_collection_ids_are_gap_free_across_restarts(spark, data_root, scratch):
    d = f"{data_root}/sf0.01"
    rows = forum_plans.labelled_rows(spark, d)
    out = f"{scratch}/labelled"
    first_year = min(r[0] for r in rows.select("batch_year").distinct().collect())
    forum_plans.collect_labelled_comments(rows.filter(F.col("batch_year") == first_year), out)
    written = forum_plans.collect_labelled_comments(rows, out)
    ids = sorted(r.id for r in written.select("id").collect())
    assert ids == list(range(1, rows.count() + 1))
    want = {r.comment_id: (r.comment_content, r.comment_sentiment) for r in rows.collect()}
    got = {r.comment_id: (r.comment_content, r.comment_sentiment) for r in written.collect()}
    assert got == want
    labels = {r.comment_id: r.label for r in forum_plans.comment_vote_labels(spark, d).collect()}
    assert all(labels[c] == s for c, (_, s) in got.items())


def test_full_refresh_restarts_after_a_stop(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    out = f"{scratch}/refresh"
    first = refresh.run_full_refresh(spark, d, out, stop_after="volatility/table").collect()
    assert all(r.written for r in first)
    second = refresh.run_full_refresh(spark, d, out).collect()
    done = {r.stage for r in first}
    assert all(not r.written for r in second if r.stage in done)
    assert all(r.written for r in second if r.stage not in done)
    assert len(second) == len(refresh.stages(out))


def test_sentiment_stream_restart_counts_each_line_once(spark, data_root, scratch):
    d = f"{data_root}/odd"
    lines = read_table(spark, d, "labelled_comments")
    first, late = lines.randomSplit([0.7, 0.3], seed=4)
    src = f"{scratch}/src"
    first.coalesce(1).write.parquet(f"{src}/a0")
    stream = ingest.file_stream(spark, f"{src}/*", "*.parquet", lines.schema, max_files=1)
    ingest.ingest_daily_sentiment(stream, f"{scratch}/t", f"{scratch}/ckpt")
    # Lines for dates already counted arrive after a restart from the checkpoint.
    late.coalesce(1).write.parquet(f"{src}/b0")
    stream = ingest.file_stream(spark, f"{src}/*", "*.parquet", lines.schema, max_files=1)
    ingest.ingest_daily_sentiment(stream, f"{scratch}/t", f"{scratch}/ckpt")
    got = ingest.read_daily_share(spark, f"{scratch}/t")
    assert _rows(got) == _rows(se.daily_positive_share(se.load_labelled(lines)))
