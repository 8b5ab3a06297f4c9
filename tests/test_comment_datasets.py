"""Growing comment datasets, ticker mentions and the trainable sentiment classifier on small built rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marketlens.operators import forum as fo
from marketlens.operators.classifier import accuracy_report, fit_sentiment, score_sentiment
from marketlens.plans import forum, sentiment

#: Creation times of two daily threads, in 2023 and 2024.
OLD, NEW = 1_678_703_400, 1_710_325_800


def _threads(spark):
    return spark.createDataFrame(
        [(1, "marketchat", "Daily Discussion Thread for March 13, 2023", OLD), (2, "marketchat", "Daily Discussion Thread for March 13, 2024", NEW)],
        "thread_id bigint, forum string, title string, created_utc bigint",
    )


def _comments(spark, rows):
    """Made-up comments given as (id, thread, place, text, year of the crawl)."""
    full = [(c, t, p, body, 1, OLD, dt.datetime(year, 6, 1)) for c, t, p, body, year in rows]
    return spark.createDataFrame(full, "comment_id bigint, thread_id bigint, position int, body string, score int, created_utc bigint, fetched_at timestamp")


def _dataset(df):
    return {r.comment_id: (r.thread_id, r.comment_content, int(r.run_year)) for r in df.collect()}


def test_each_run_adds_only_unseen_comments(spark, scratch):
    first = [(1, 1, 1, "One, İ", 2023), (2, 1, 2, None, 2023)]
    later = [(1, 1, 1, "changed", 2024), (2, 1, 2, "now here", 2024), (3, 2, 1, "Three", 2024), (4, 1, 3, "late", 2024)]
    out = f"{scratch}/grown"
    threads, comments = _threads(spark), _comments(spark, first + later)
    forum.collect_increment(threads, comments, out, 2023)
    written = {f: os.path.getmtime(f"{out}/run_year=2023/{f}") for f in os.listdir(f"{out}/run_year=2023")}
    want = {1: (1, "one i", 2023), 2: (1, "now here", 2024), 3: (2, "three", 2024), 4: (1, "late", 2024)}
    assert _dataset(forum.collect_increment(threads, comments, out, 2024)) == want
    assert _dataset(forum.collect_increment(threads, comments, out, 2024)) == want
    assert written == {f: os.path.getmtime(f"{out}/run_year=2023/{f}") for f in os.listdir(f"{out}/run_year=2023")}
    # A run that was stopped before its commit starts over.
    os.remove(f"{out}/run_year=2024/_SUCCESS")
    assert _dataset(forum.collect_increment(threads, comments, out, 2024)) == want


def test_a_thread_fills_up_to_its_cap_over_runs(spark):
    listed = spark.createDataFrame([(c, t, c) for t in (1, 2) for c in range(10 * t, 10 * t + 6)], "comment_id bigint, thread_id bigint, position int")
    written = listed.filter("comment_id in (12, 14)").select("comment_id", "thread_id")
    fresh = fo.unseen_comments(listed, written, fo.listing_order(), cap=4)
    assert sorted(r.comment_id for r in fresh.collect()) == [10, 11, 20, 21, 22, 23]


def _collected(spark, rows):
    return spark.createDataFrame(
        [(c, "marketchat", t, dt.date(year, 3, 13), c, f"text {c}", "positive", year) for c, t, year in rows],
        "comment_id bigint, forum string, thread_id bigint, base_dt date, listing_rank int, comment_content string, comment_sentiment string, batch_year int",
    )


def test_late_comments_join_a_written_year(spark, scratch):
    steps = [[(5, 2, 2024)], [(5, 2, 2024), (1, 1, 2023)], [(5, 2, 2024), (1, 1, 2023), (6, 2, 2024), (7, 3, 2024)]]
    for rows in steps:
        daily = forum.collect_daily_comments(_collected(spark, rows).drop("comment_sentiment"), f"{scratch}/daily")
        labelled = forum.collect_labelled_comments(_collected(spark, rows), f"{scratch}/labelled")
        assert sorted(r.comment_id for r in daily.collect()) == sorted(c for c, _, _ in rows)
        assert sorted(r.id for r in labelled.collect()) == list(range(1, len(rows) + 1))
    # A batch that was stopped before its commit is written again.
    os.remove(f"{scratch}/daily/batch_year=2024/batch=000001/_SUCCESS")
    again = forum.collect_daily_comments(_collected(spark, steps[-1]).drop("comment_sentiment"), f"{scratch}/daily")
    assert sorted(r.comment_id for r in again.collect()) == [1, 5, 6, 7]


def test_cashtags_name_every_company_of_a_symbol(spark):
    comments = spark.createDataFrame(
        [(1, 0, "buy $velm and $VELM1, up"), (2, 86400, "$$ORB.B sell $ 5"), (3, 0, "VELM $5 $"), (4, 0, "$velmo $tesx"), (5, 0, "")],
        "comment_id bigint, created_utc bigint, body string",
    )
    symbols = spark.createDataFrame([("VELM", "Velmo"), ("VELM", "Velmo"), ("velm", "Velmora"), ("ORB", "Orbex"), ("TESX", "Velmo"), ("VELMO", "Velmo")], "symbol string, company_name string")
    found = sorted(tuple(r) for r in fo.company_mentions(comments, symbols).collect())
    day = dt.date(1970, 1, 1)
    assert found == [("Orbex", 2, dt.date(1970, 1, 2), "negative"), ("Velmo", 1, day, "positive"), ("Velmo", 4, day, "positive"), ("Velmora", 1, day, "positive")]


def _labelled(spark, n, offset=0):
    """Made-up comments; a certain word stands in all positive ones and in no other."""
    rows = [(f"w{(i * 7) % 50} w{(i * 13) % 50} {'Yay!' if i % 3 == 0 else 'w1'} n{i + offset}", "positive" if i % 3 == 0 else "negative") for i in range(n)]
    return spark.createDataFrame(rows, "comment_content string, comment_sentiment string")


def test_the_classifier_learns_a_telling_word(spark, scratch):
    from pyspark.ml import PipelineModel

    model = fit_sentiment(_labelled(spark, 600))
    model.write().save(f"{scratch}/model")
    scored = score_sentiment(_labelled(spark, 200, 10_000), PipelineModel.load(f"{scratch}/model"))
    report = accuracy_report(scored).first()
    assert report.rows == 200 and report.accuracy > 0.95 and report.commoner_label_accuracy == pytest.approx(133 / 200)
    odd = spark.createDataFrame([(t,) for t in ("yay", "YAY", "", None, "  ", "🚀")], "comment_content string")
    scores = [r.positive_score for r in score_sentiment(odd, model).collect()]
    assert scores[0] == scores[1] and all(0 <= s <= 1 for s in scores)
    assert fit_sentiment(_labelled(spark, 30).filter("comment_sentiment = 'positive'")) is None
    assert score_sentiment(odd, None).select("positive_score", "predicted").distinct().collect() == [(None, None)]


def test_training_reports_accuracy_on_new_texts(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    scored = sentiment.sentiment_classifier_training(spark, d, f"{scratch}/model", f"{scratch}/report")
    loaded = sentiment.labelled_comment_load(spark, d).filter("comment_sentiment is not null")
    texts = lambda year: {r[0] for r in loaded.filter(F.year("base_dt") == year).select("comment_content").collect()}
    assert sorted(r.comment_content for r in scored.collect()) == sorted(texts(2024) - texts(2023))
    report = spark.read.option("header", True).csv(f"{scratch}/report").first()
    assert 0 <= float(report.accuracy) <= 1 and float(report.commoner_label_accuracy) >= 0.5


def test_companies_with_one_symbol_share_their_mentions(spark):
    comments = spark.createDataFrame([(1, 0, "$AB up"), (2, 0, "$ab and $CD")], "comment_id long, created_utc long, body string")
    symbols = spark.createDataFrame([("AB", f"made-up company {i}") for i in range(50)] + [("AB", "both"), ("cd", "both")], "symbol string, company_name string")
    shared = fo.listing_mentions(comments, fo.company_listings(symbols))
    assert sorted((r.symbols, r.comment_id) for r in shared.collect()) == [(["AB"], 1), (["AB"], 2), (["AB", "CD"], 1), (["AB", "CD"], 2)]
    assert fo.company_mentions(comments, symbols).count() == 2 * 51
