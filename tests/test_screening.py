"""Ratio portfolios, yield curve spells, forecasts, trending words and commenters' calls on small built rows."""

import datetime as dt

import numpy as np
import pytest

from marketlens.operators import forum as fo
from marketlens.operators.forecast import fit_and_forecast
from marketlens.operators.portfolios import group_returns, known_quarters
from marketlens.operators.spells import inversion_spells

D = dt.date


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_a_report_counts_from_90_to_365_days(spark):
    ratios = spark.createDataFrame([("A", D(2023, 1, 1), 1.0), ("A", D(2023, 3, 31), 2.0), ("B", D(2022, 7, 1), 3.0)], "company_name string, base_dt date, x double")
    assert sorted(tuple(r) for r in known_quarters(ratios, ["x"]).collect()) == [
        ("A", D(2023, 4, 1), 1.0), ("A", D(2023, 7, 1), 2.0), ("A", D(2023, 10, 1), 2.0), ("A", D(2024, 1, 1), 2.0),
        ("B", D(2022, 10, 1), 3.0), ("B", D(2023, 1, 1), 3.0), ("B", D(2023, 4, 1), 3.0), ("B", D(2023, 7, 1), 3.0),
    ]


def test_companies_are_sorted_into_five_groups(spark):
    names = [f"C{i:02}" for i in range(12)]
    ratios = spark.createDataFrame([(n, D(2023, 1, 1), float(i // 2) if i != 3 else None) for i, n in enumerate(names)], "company_name string, base_dt date, x double")
    prices = [(n.lower(), D(2023, 3, 30), 100.0) for n in names] + [(n.lower(), D(2023, 7, 1), 100.0 + i) for i, n in enumerate(names) if i != 11]
    found = group_returns(ratios, spark.createDataFrame(prices, "company_name string, base_date date, stock_price double"), ["x"])
    # Ten companies are left: one lacks the ratio, one the later price.
    left = [i for i in range(11) if i != 3]
    expected = [("x", D(2023, 4, 1), g + 1, 2, pytest.approx(np.mean(left[2 * g : 2 * g + 2]))) for g in range(5)]
    assert _rows(found) == expected


def test_spells_pass_over_gaps_and_end_at_equal_yields(spark):
    rows = [
        (D(2024, 1, 1), 1.0, 2.0, 50.0), (D(2024, 1, 2), 3.0, 2.0, None), (D(2024, 1, 3), None, 2.0, 60.0), (D(2024, 1, 4), 2.5, 2.0, None),
        (D(2024, 1, 5), 2.0, 2.0, 70.0), (D(2024, 1, 8), 2.1, 2.0, 80.0), (D(2024, 7, 4), None, None, 90.0), (D(2024, 7, 10), 5.0, 4.0, 100.0),
    ]
    panel = spark.createDataFrame(rows, "base_dt date, a double, b double, i double")
    found = [tuple(r) for r in inversion_spells(panel, "a", "b", "i").orderBy("start_dt").collect()]
    assert [(r[0], r[1], r[2], float(r[3])) for r in found] == [(D(2024, 1, 2), D(2024, 1, 4), 2, 1.0), (D(2024, 1, 8), D(2024, 7, 10), 2, 1.0)]
    assert found[0][4:] == (pytest.approx(20.0), pytest.approx(50.0)) and found[1][4:] == (pytest.approx(25.0), None)


def test_a_forecast_learns_and_keeps_rows_with_gaps(spark):
    generator = np.random.default_rng(1)
    make = lambda n: [(i, float(x) if i % 9 else None, float(z), bool(x > 0.2)) for i, (x, z) in enumerate(generator.normal(size=(n, 2)))]
    schema = "k int, x double, z double, up boolean"
    train, rows = (spark.createDataFrame(make(n), schema) for n in (300, 100))
    found = fit_and_forecast(train, rows, ["x", "z"], "up").collect()
    assert len(found) == 100 and np.mean([(r.probability >= 0.5) == r.up for r in found if r.x is not None]) > 0.9
    assert {r.probability for r in fit_and_forecast(train.filter("up"), rows, ["x", "z"], "up").collect()} == {None}
    assert fit_and_forecast(train, rows.limit(0), ["x", "z"], "up").count() == 0


def test_words_rise_from_week_to_week(spark):
    # Made-up comments: ten in the first week, ten in the second, none in the third, one in the fourth.
    week = 7 * 86400
    texts = [(4 * 86400, "Old news, old"), (4 * 86400 + week, "MOON moon old"), (4 * 86400 + 3 * week, "moon")]
    rows = [(t, body) for t, body in texts[:2] for _ in range(8)] + [(texts[0][0], "")] * 2 + [(texts[1][0], "café")] * 2 + [texts[2]]
    found = [tuple(r) for r in fo.weekly_words(spark.createDataFrame(rows, "created_utc long, body string")).orderBy("word_rank").collect()]
    z = lambda a, b: round((a / 10 - b / 10) / (((a + b) / 20) * (1 - (a + b) / 20) * 0.2) ** 0.5, 6)
    monday = D(1970, 1, 12)
    assert found == [(monday, 1, "moon", 8, 0, z(8, 0)), (monday, 2, "café", 2, 0, z(2, 0))]


def test_words_are_found_once_per_comment(spark):
    comments = spark.createDataFrame([(0, "moon")], "created_utc long, body string").repartition(2)
    plan = fo.weekly_words(comments)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all(") == 1


def test_comments_without_time_or_text_have_no_trending_words(spark):
    # Made-up comments; repeated ones each count, and a null text still counts as a comment of its week.
    week = 7 * 86400
    rows = [(4 * 86400, "old")] * 2 + [(4 * 86400 + week, "moon")] * 2 + [(4 * 86400 + week, None)] * 2 + [(None, "moon")] * 3 + [(None, None), (4 * 86400 + week, "")]
    found = fo.weekly_words(spark.createDataFrame(rows, "created_utc long, body string")).collect()
    share = 2 / 7
    assert [tuple(r) for r in found] == [(D(1970, 1, 12), 1, "moon", 2, 0, round(0.4 / (share * (1 - share) * (1 / 5 + 1 / 2)) ** 0.5, 6))]


def test_a_mood_of_one_half_calls_nothing(spark):
    rows = [(1, "a", 0, "buy"), (2, "a", 86400, "sell|puts"), (3, "a", 0, "buy sell"), (4, "b", 0, ""), (5, "", -1, "up")]
    calls = fo.market_calls(spark.createDataFrame(rows, "comment_id long, author string, created_utc long, body string"))
    assert _rows(calls) == [("", D(1969, 12, 31), 1), ("a", D(1970, 1, 1), 1), ("a", D(1970, 1, 2), -1)]


def test_moods_are_scored_once_however_often_they_are_named(spark):
    comments = spark.createDataFrame([(1, "a", 0, "buy")], "comment_id long, author string, created_utc long, body string")
    plan = fo.market_calls(comments.repartition(2))._jdf.queryExecution().optimizedPlan().toString()
    # Once for the result, and at most once for each of the two conditions on it.
    assert 1 <= plan.count("split(") <= 3
