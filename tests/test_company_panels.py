"""Valuation, growth, risk, monthly bars, change audits and price predictions on small built rows."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators import quotes as q
from marketlens.operators import stats
from marketlens.operators.growth import daily_valuation, yearly_growth
from marketlens.operators.joins import latest_date_join
from marketlens.operators.risk import risk_report, running_high

D = dt.date


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_latest_date_join_looks_back_only(spark):
    left = spark.createDataFrame([("Velmo", D(2024, 1, 1)), ("VELMO", D(2024, 1, 10)), ("Velmo", D(2024, 1, 30)), ("none", D(2024, 1, 10)), (None, D(2024, 1, 10)), ("velmo", None)], "name string, d date")
    right = spark.createDataFrame([("velmo", D(2024, 1, 3), 3.0), ("velmo", D(2024, 1, 10), 10.0), ("velmo", D(2024, 2, 1), 99.0)], "name string, rd date, v double")
    found = latest_date_join(left, right, "name", "d", "name", "rd", ["v"], "at", max_days=7)
    assert _rows(found) == sorted([
        ("Velmo", D(2024, 1, 1), None, None), ("VELMO", D(2024, 1, 10), D(2024, 1, 10), 10.0), ("Velmo", D(2024, 1, 30), None, None),
        ("none", D(2024, 1, 10), None, None), (None, D(2024, 1, 10), None, None), ("velmo", None, None, None),
    ], key=str)
    assert latest_date_join(left, right, "name", "d", "name", "rd", ["v"], "at").filter("d = '2024-01-30'").first().v == 10.0


def test_a_quarter_is_valid_until_the_next(spark):
    quarters = spark.createDataFrame(
        [("Velmo", D(2023, 3, 31), 10.0, 2.0, 1.0), ("Velmo", D(2023, 6, 30), 10.0, 4.0, 1.0), ("Velmo", D(2023, 9, 30), 10.0, 0.0, 1.0), ("Velmo", D(2023, 12, 31), 10.0, 5.0, -1.0),
         ("VELMO", D(2023, 6, 30), 1.0, 1.0, None)],
        "company_name string, base_dt date, shares double, tot_cptl double, earnings double",
    )
    prices = spark.createDataFrame([("velmo", D(2023, 3, 30), 1.0), ("velmo", D(2023, 6, 30), 3.0), ("velmo", D(2023, 10, 2), 4.0), ("velmo", D(2025, 1, 2), 6.0), ("other", D(2025, 1, 2), 6.0)], "company_name string, base_date date, stock_price double")
    assert _rows(daily_valuation(quarters, prices)) == sorted([
        ("Velmo", D(2023, 6, 30), D(2023, 6, 30), 3.0, 30.0, 7.5, None),
        ("Velmo", D(2023, 10, 2), D(2023, 9, 30), 4.0, 40.0, None, None),
        ("Velmo", D(2025, 1, 2), D(2023, 12, 31), 6.0, 60.0, 12.0, 30.0),
        ("VELMO", D(2023, 6, 30), D(2023, 6, 30), 3.0, 3.0, 3.0, None),
        ("VELMO", D(2023, 10, 2), D(2023, 6, 30), 4.0, 4.0, 4.0, None),
        ("VELMO", D(2025, 1, 2), D(2023, 6, 30), 6.0, 6.0, 6.0, None),
    ], key=str)


def test_growth_takes_the_latest_quarter_a_year_before(spark):
    quarters = spark.createDataFrame(
        [("Velmo", D(2023, 1, 1), 100.0, -5.0, 10.0), ("Velmo", D(2023, 1, 5), 200.0, 5.0, None), ("Velmo", D(2023, 12, 31), 300.0, 10.0, 20.0), ("Velmo", D(2024, 1, 20), 50.0, 0.0, 20.0)],
        "company_name string, base_dt date, tot_revenue double, oprtn_prft double, tot_ast double",
    )
    prices = spark.createDataFrame([("VELMO", D(2022, 12, 29), 10.0), ("VELMO", D(2023, 12, 31), 15.0), ("VELMO", D(2024, 1, 2), 99.0)], "company_name string, base_date date, stock_price double")
    assert _rows(yearly_growth(quarters, prices)) == [
        ("Velmo", D(2023, 12, 31), D(2023, 1, 5), 50.0, 100.0, None, 50.0),
        ("Velmo", D(2024, 1, 20), D(2023, 1, 5), -75.0, -100.0, None, None),
    ]


def test_risk_report_equals_numpy(spark):
    generator = np.random.default_rng(8)
    days = [D(2020, 1, 1) + dt.timedelta(int(k)) for k in np.cumsum(generator.integers(1, 9, 300))]
    index, own = generator.normal(size=(2, 300))
    price = np.abs(np.cumsum(generator.normal(size=300))) + 1
    rows = [("usxc", d, 1.0, float(i)) for d, i in zip(days, index, strict=True)]
    rows += [("velmo", d, float(p), float(x)) for d, p, x in zip(days[5:], price[5:], own[5:], strict=True)]
    rows += [("one", days[0], -1.0, 2.0), ("still", days[0], 5.0, None)]
    report = {r.company_name: r for r in risk_report(spark.createDataFrame(rows, "company_name string, base_date date, stock_price double, fluctuation_value double"), "usxc").collect()}
    velmo = report["velmo"]
    assert (velmo.move_days, velmo.paired_days) == (295, 295)
    assert velmo.volatility == pytest.approx(np.std(own[5:], ddof=1))
    assert velmo.beta == pytest.approx(np.cov(own[5:], index[5:])[0, 1] / np.var(index[5:], ddof=1))
    assert velmo.max_drawdown == pytest.approx(max(100 * (1 - price[5:] / np.maximum.accumulate(price[5:]))))
    assert report["usxc"].beta == pytest.approx(1) and report["usxc"].max_drawdown == 0
    assert tuple(report["one"])[1:] == (1, None, 1, None, None) and tuple(report["still"])[1:] == (0, None, 0, None, 0.0)


def test_running_high_spans_years(spark):
    values = [(D(2020 + k // 3, 1 + k % 3, 1), v) for k, v in enumerate([5.0, 9.0, 1.0, 2.0, None, 8.0, 10.0, 3.0])]
    rows = spark.createDataFrame([("a", d, v) for d, v in values], "k string, d date, v double")
    assert [r.high for r in running_high(rows, "k", "d", "v").orderBy("d").collect()] == [5, 9, 9, 9, 9, 9, 10, 10]


HISTORY = "symbol string, base_dt date, closing_price double, open_price double, high_price double, low_price double, volume string, fluctuation_value double"


def test_monthly_bars_pass_over_gaps(spark):
    rows = [
        ("a", D(2024, 1, 2), 10.0, None, 12.0, 8.0, "460.09M", None), ("a", D(2024, 1, 3), 11.0, 10.5, 13.0, None, "-", None),
        ("a", D(2024, 1, 31), 9.0, 11.0, None, 7.0, "1,500", None), ("a", D(2024, 2, 1), 1.0, None, None, None, None, None), ("a", D(2024, 2, 2), 2.0, None, None, None, "K", None),
        ("b", D(2024, 1, 2), 1.0, 1.0, 1.0, 1.0, "12.50K", None), ("b", D(2024, 1, 3), 1.0, 1.0, 1.0, 1.0, "1.20B", None), ("b", D(2024, 1, 4), 1.0, 1.0, 1.0, 1.0, "5.0X", None),
    ]
    assert _rows(q.monthly_bars(spark.createDataFrame(rows, HISTORY))) == [
        ("a", D(2024, 1, 1), 3, 10.5, 13.0, 7.0, 9.0, pytest.approx(460_091_500)),
        ("a", D(2024, 2, 1), 2, None, None, None, 2.0, None),
        ("b", D(2024, 1, 1), 3, 1.0, 1.0, 1.0, 1.0, pytest.approx(1_200_012_500)),
    ]


def test_a_mistyped_close_shows_on_two_days(spark):
    closes = [(D(2024, 1, 2), 100.0, 0.0), (D(2024, 1, 3), 101.0, 1.0), (D(2024, 1, 9), 120.0, 0.99), (D(2024, 1, 10), 103.0, 0.98), (D(2024, 1, 11), 0.0, None), (D(2024, 1, 12), 5.0, 1.0)]
    rows = spark.createDataFrame([("a", d, c, None, None, None, None, x) for d, c, x in closes], HISTORY)
    found = q.change_disagreements(rows).orderBy("base_dt").collect()
    assert [(r.base_dt, r.previous_dt) for r in found] == [(D(2024, 1, 9), D(2024, 1, 3)), (D(2024, 1, 10), D(2024, 1, 9))]
    assert found[0].computed_change == pytest.approx(100 * 19 / 101)


def test_predictions_come_from_training_rows_alone(spark):
    generator = np.random.default_rng(2)
    x = generator.normal(size=(40, 2))
    y = 3 + x @ np.array([2.0, -1.0]) + generator.normal(size=40) / 10
    schema = "k int, y double, a double, b double"
    rows = spark.createDataFrame([(i, float(y[i]), float(x[i, 0]) if i % 7 else None, float(x[i, 1])) for i in range(40)], schema)
    train, test = rows.filter("k < 30"), rows.filter("k >= 30")
    filled = np.where(np.arange(40) % 7 == 0, np.nan, x[:, 0])
    a = np.where(np.isnan(filled), np.nanmean(filled[:30]), filled)
    design = np.column_stack([np.ones(40), a, x[:, 1]])
    expected = design[30:] @ np.linalg.lstsq(design[:30], y[:30], rcond=None)[0]
    got = {r.k: r.prediction for r in stats.linear_predictions(train, test, "y", ["a", "b"]).collect()}
    assert [got[k] for k in range(30, 40)] == pytest.approx(expected.tolist())
    changed = test.withColumn("a", F.when(F.col("k") == 30, F.lit(1e6)).otherwise(F.col("a")))
    assert {r.k: r.prediction for r in stats.linear_predictions(train, changed, "y", ["a", "b"]).filter("k > 30").collect()} == {k: v for k, v in got.items() if k > 30}
    for few in (train.limit(0), train.limit(3), train.withColumn("a", F.lit(None).cast("double"))):
        assert {r.prediction for r in stats.linear_predictions(few, test, "y", ["a", "b"]).collect()} == {None}


def test_statistics_of_nothing_keep_their_rows(spark):
    none = spark.createDataFrame([], "y double, a double, b double")
    assert _rows(stats.correlate_with(none, "y", ["y", "a"])) == [("a", 0, None), ("y", 0, None)]
    assert len(_rows(stats.correlation_matrix(none, ["y", "a", "b"]))) == 9
    assert [r[0] for r in _rows(stats.ols_terms(none, "y", ["a", "b"]).select("indpn_vrbl"))] == ["a", "b", "const"]
    assert tuple(stats.ols_fit_summary(none, "y", ["a", "b"]).first()) == (0, 2, None, None, None, None, None)
