"""Daily-thread titles, comment versions, cleaning, chunking and votes."""

import datetime as dt
import decimal
import shutil

from pyspark.sql import functions as F

from marketlens.operators import forum as fo
from marketlens.operators.scoring import LexiconClassifier, score_chunks
from marketlens.operators.sentiment import daily_positive_share, share_dispersion, weekly_share_momentum
from marketlens.plans import forum, panels


def test_daily_title_rules(spark):
    # Titles and threads are made up for the test.
    rows = [
        (1, "f", "Daily Discussion Thread for March 5, 2024", 1709632800),
        (2, "f", "Daily Discussion Thread for March 05, 2024", 1709632800),
        (3, "f", "Daily Discussion Thread for March 5, 2024", 1709632900),  # repost
        (4, "f", "Daily Discussion Thread for February 30, 2024", 1709000000),
        (5, "f", "daily discussion thread for March 6, 2024", 1709700000),
        (6, "f", "Daily Discussion Thread for March 7, 2024 (continued)", 1709800000),
        (7, "f", "Daily Discussion Thread for March 8, 2022", 1709900000),
        (8, "f", "Daily Discussion Thread for March 9, 2024\n", 1709990000),
        (9, "f", "What Are Your Moves Tomorrow, March 9, 2024", 1709990000),
        (10, "g", "Daily Discussion Thread for March 5, 2024", 1709596800 - 3600),  # evening before
    ]
    threads = spark.createDataFrame(rows, "thread_id long, forum string, title string, created_utc long")
    sel = fo.select_daily_threads(threads)
    got = sorted((r.forum, r.thread_id, r.title_date, r.base_dt) for r in sel.collect())
    assert got == [
        ("f", 1, dt.date(2024, 3, 5), dt.date(2024, 3, 5)),
        ("f", 2, dt.date(2024, 3, 5), dt.date(2024, 3, 5)),
        ("g", 10, dt.date(2024, 3, 5), dt.date(2024, 3, 4)),
    ]
    audit = {r.thread_id: r.reason for r in fo.audit_daily_titles(threads, sel).collect()}
    assert audit == {3: "repost", 4: "impossible_date", 5: "malformed", 6: "malformed", 7: "malformed", 8: "malformed"}


COMMENT_SCHEMA = "comment_id long, thread_id long, parent_id long, position int, author string, body string, score int, created_utc long, fetched_at timestamp"


def _c(cid, tid, pos, body, score=1, fetched=dt.datetime(2024, 1, 1), author="a"):
    return (cid, tid, None, pos, author, body, score, 0, fetched)


def test_latest_version_and_listing(spark):
    t1, later = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [
        _c(1, 7, 2, "old", 1, t1), _c(1, 7, 2, "new", 5, later), _c(1, 7, 2, "new", 5, later),  # re-fetch and exact repeat
        _c(2, 7, 1, None, 1, t1),  # stub
        _c(3, 7, 1, "b", 2, t1), _c(3, 7, 1, "a", 2, t1),  # same fetch and score: smaller body
        _c(4, 7, 3, "", 1, t1), _c(5, 8, 1, "x", 1, t1),
    ]
    comments = spark.createDataFrame(rows, COMMENT_SCHEMA)
    selected = spark.createDataFrame([(7,)], "thread_id long")
    listing = sorted((r.comment_id, r.listing_rank, r.body) for r in fo.comment_listing(comments, selected).collect())
    assert listing == [(1, 2, "new"), (3, 1, "a"), (4, 3, "")]
    capped = fo.capped_listing(comments, selected, cap=2).collect()
    assert sorted(r.comment_id for r in capped) == [1, 3]


def test_sentiment_reads_every_comment_of_a_long_thread(spark, data_root, scratch):
    # Comments are made up for the test: 300 positive ones, then 100 negative ones.
    for name in ("quote_exports", "market_exports", "usd_rates", "index_history"):
        shutil.copyfile(f"{data_root}/sf0.001/{name}.parquet", f"{scratch}/{name}.parquet")
    created = int(dt.datetime(2024, 3, 5, 12, tzinfo=dt.timezone.utc).timestamp())
    thread = [(7, "f", "Daily Discussion Thread for March 5, 2024", created)]
    spark.createDataFrame(thread, "thread_id long, forum string, title string, created_utc long").write.parquet(f"{scratch}/forum_threads.parquet")
    comments = [_c(i, 7, i, "buy calls moon" if i < 300 else "sell puts") for i in range(400)]
    spark.createDataFrame(comments, COMMENT_SCHEMA).write.parquet(f"{scratch}/forum_comments.parquet")
    hour = forum.thread_sentiment_by_hour(spark, scratch).first()
    week = panels.weekly_sentiment_momentum(spark, scratch).first()
    assert [(r.comments, str(r.positive_percentage)) for r in (hour, week)] == [(400, "75.00")] * 2
    assert str(panels.forum_sentiment_dispersion(spark, scratch).first().min_percentage) == "75.00"
    assert forum.forum_daily_sentiment(spark, scratch).first().comments == 300


def test_clean_and_chunk_boundaries(spark):
    body = "a,b|c\r\nd"
    emoji = "😀" * 600
    rows = [(1, 1, body), (2, 1, "x" * 512), (3, 1, "y" * 513), (4, 1, ""), (5, 1, emoji), (6, 1, "z" * 1025)]
    capped = spark.createDataFrame(rows, "comment_id long, thread_id long, body string")
    cleaned = fo.clean_comments(capped)
    first = cleaned.filter("comment_id = 1").first()
    assert first.clean_text == "ab c  d" and first.comment_content == "ab c  d"
    chunks = fo.chunk_comments(cleaned).collect()
    per = {}
    for r in chunks:
        per.setdefault(r.comment_id, []).append(r)
    assert [len(per[i]) for i in (1, 2, 3, 5, 6)] == [1, 1, 2, 2, 3] and 4 not in per
    assert [c.chunk_chars for c in sorted(per[3], key=lambda c: c.chunk_no)] == [512, 1]
    assert "".join(c.chunk_text for c in sorted(per[5], key=lambda c: c.chunk_no)) == emoji


def test_votes_and_scorer_agree(spark):
    # Comment texts are made up for the test.
    rows = [(1, "buy calls moon"), (2, "sell puts"), (3, "nothing here"), (4, ""), (5, ("buy " * 200) + ("sell " * 300))]
    cleaned = spark.createDataFrame(rows, "comment_id long, clean_text string")
    mean = {r.comment_id: r for r in fo.vote_labels(cleaned, "mean").collect()}
    assert mean[1].label == "positive" and mean[2].label == "negative"
    assert mean[3].mean_score == 0.5 and mean[3].label == "positive"
    assert mean[4].label is None and mean[4].n_chunks == 0
    half = {r.comment_id: r for r in fo.vote_labels(cleaned, "half_sum").collect()}
    assert half[1].label == "negative" and half[3].half_sum == 0.25
    chunks = fo.chunk_comments(cleaned.withColumn("thread_id", F.lit(1)))
    scored = score_chunks(chunks, LexiconClassifier)
    again = {r.comment_id: r for r in fo.vote_from_chunk_scores(scored, cleaned).collect()}
    for cid, r in mean.items():
        assert again[cid].label == r.label
        assert (again[cid].mean_score is None) == (r.mean_score is None)
        if r.mean_score is not None:
            assert abs(again[cid].mean_score - r.mean_score) < 1e-12


def test_positive_share_rounds_half_up_exactly(spark):
    rows = [(dt.date(2024, 1, 1), "positive")] + [(dt.date(2024, 1, 1), "negative")] * 31
    rows += [(dt.date(2024, 1, 2), None)] + [(dt.date(2024, 1, 3), "positive"), (dt.date(2024, 1, 3), None)]
    df = spark.createDataFrame(rows, "base_dt date, comment_sentiment string")
    got = {r.base_dt: r.positive_percentage for r in daily_positive_share(df).collect()}
    assert str(got[dt.date(2024, 1, 1)]) == "3.13"
    assert got[dt.date(2024, 1, 2)] is None
    assert str(got[dt.date(2024, 1, 3)]) == "100.00"


def test_approx_commenters_close_to_exact(spark, data_root):
    from marketlens.plans.forum import approx_daily_commenters
    from marketlens.sources import read_table

    d = f"{data_root}/sf0.01"
    est = {(r.forum, r.comment_day): r.commenters_est for r in approx_daily_commenters(spark, d).collect()}
    comments = read_table(spark, d, "forum_comments").join(read_table(spark, d, "forum_threads").select("thread_id", "forum"), "thread_id")
    exact = comments.groupBy("forum", F.date_from_unix_date(F.floor(F.col("created_utc") / 86400).cast("int")).alias("day")).agg(
        F.count_distinct("author").alias("n")
    )
    for r in exact.collect():
        e = est[(r.forum, r.day)]
        assert (e == 0) if r.n == 0 else abs(e - r.n) <= 0.05 * r.n


def test_weekly_share_momentum_weeks_and_gaps(spark):
    d = dt.date
    # Two forums; 2024-01-07 is a Sunday (week of 01-01), 01-08 a Monday.
    rows = [
        ("a", d(2024, 1, 2), "positive"),
        ("a", d(2024, 1, 7), "negative"),
        ("a", d(2024, 1, 8), "positive"),
        ("a", d(2024, 1, 9), None),
        ("a", d(2024, 1, 22), "negative"),
        ("b", d(2024, 1, 8), "negative"),
    ]
    labelled = spark.createDataFrame(rows, "forum string, base_dt date, comment_sentiment string")
    closes = spark.createDataFrame(
        [(d(2024, 1, 3), 100.0), (d(2024, 1, 5), 110.0), (d(2024, 1, 10), 121.0), (d(2024, 1, 12), None),
         (d(2024, 1, 24), 50.0)],
        "base_date date, close double",
    )
    got = {
        (r.forum, r.week_start): (r.comments, r.positive_percentage, r.previous_percentage, r.share_change, r.composite_change_pct)
        for r in weekly_share_momentum(labelled, closes).collect()
    }
    dec = decimal.Decimal
    assert set(got) == {("a", d(2024, 1, 1)), ("a", d(2024, 1, 8)), ("a", d(2024, 1, 22)), ("b", d(2024, 1, 8))}
    assert got[("a", d(2024, 1, 1))] == (2, dec("50.00"), None, None, None)
    c, share, prev, change, idx = got[("a", d(2024, 1, 8))]
    assert (c, share, prev, change) == (2, dec("100.00"), dec("50.00"), dec("50.00"))
    assert abs(idx - 10.0) < 1e-9
    # The week of 01-15 has no comments and no close: both comparisons stay empty.
    assert got[("a", d(2024, 1, 22))] == (1, dec("0.00"), None, None, None)
    c, share, prev, change, idx = got[("b", d(2024, 1, 8))]
    assert (c, share, prev, change) == (1, dec("0.00"), None, None)
    assert abs(idx - 10.0) < 1e-9


def test_share_dispersion_across_forums(spark):
    d = dt.date
    shares = spark.createDataFrame(
        [
            (d(2024, 1, 2), decimal.Decimal("40.00")),
            (d(2024, 1, 2), decimal.Decimal("50.00")),
            (d(2024, 1, 2), decimal.Decimal("60.00")),
            (d(2024, 1, 2), None),
            (d(2024, 1, 3), decimal.Decimal("75.50")),
            (d(2024, 1, 4), None),
        ],
        "base_dt date, positive_percentage decimal(5,2)",
    )
    closes = spark.createDataFrame(
        [(d(2024, 1, 2), 13.5), (d(2024, 1, 2), 14.0), (d(2024, 1, 3), None), (d(2024, 1, 5), 12.0)],
        "base_dt date, close double",
    )
    got = {r.base_dt: r for r in share_dispersion(shares, closes).collect()}
    assert set(got) == {d(2024, 1, 2), d(2024, 1, 3)}
    day = got[d(2024, 1, 2)]
    assert (day.forums, day.min_percentage, day.max_percentage, day.vix_closing_price) == (
        3, decimal.Decimal("40.00"), decimal.Decimal("60.00"), 14.0
    )
    assert abs(day.share_stddev - 10.0) < 1e-12
    one = got[d(2024, 1, 3)]
    assert (one.forums, one.share_stddev, one.vix_closing_price) == (1, None, None)
