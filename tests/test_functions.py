"""Scalar expressions: parsing, binary-exact rounding, safe arithmetic, distributions."""

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from marketlens.functions import (
    file_stem_symbol,
    parse_amount,
    parse_dashed_date,
    parse_first_date,
    parse_load_timestamp,
    parse_number,
    percent_text,
    round_half_even_binary,
    safe_div,
    utc_date_of_epoch,
)
from marketlens.functions.distributions import f_upper_tail, t_quantile, t_two_sided_p


def test_rounding_follows_the_binary_value(spark):
    values = [2.675, 0.125, 2.665, 1.005, -0.001, 1234567.891]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even_binary("x", 2)).collect()]
    assert got == [round(v, 2) for v in values]
    texts = [r[0] for r in df.select(percent_text("x")).collect()]
    assert texts == ["%.2f%%" % v for v in values]
    assert texts[4] == "-0.00%"


def test_rounding_matches_python_on_many_ties(spark):
    rng = np.random.default_rng(7)
    vals = (rng.integers(0, 200000, 3000) / 1000.0 + 0.005).tolist()
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    got = [r[0] for r in df.select(round_half_even_binary("x", 2)).collect()]
    assert got == [round(v, 2) for v in vals]


def test_export_text_parsers(spark):
    rows = [("KOSPI.csv", "2023- 12- 28", "2,655.28"), ("UST2Y=X.csv", "2024-02-30", "-"), ("a.b.csv", "2024-01-05", "1e3")]
    df = spark.createDataFrame(rows, "f string, d string, c string")
    got = df.select(file_stem_symbol("f"), parse_dashed_date("d"), parse_number("c")).collect()
    assert [tuple(r) for r in got] == [
        ("kospi", dt.date(2023, 12, 28), 2655.28),
        ("ust2y=x", None, None),
        ("a.b", dt.date(2024, 1, 5), 1000.0),
    ]


def test_statement_amounts(spark):
    rows = [("123",), ("1.9511E+11",), ("None",), ("-",), ("-42",), ("NaN",), ("12abc",), (None,)]
    df = spark.createDataFrame(rows, "a string")
    got = [r[0] for r in df.select(parse_amount("a")).collect()]
    assert got == [123.0, 1.9511e11, None, None, -42.0, None, None, None]


def test_comment_dates_and_load_times(spark):
    rows = [
        ("2024-03-14", "2025-01-05 00:08:50.000000"),
        ("03/14/2024", "2025-01-05T00:08:31"),
        ("2024/03/14", "2025-01-05"),
        ("20240314", "LOAD_DT"),
        ("2024-02-30", None),
        ("N/A", ""),
    ]
    df = spark.createDataFrame(rows, "d string, t string")
    got = df.select(parse_first_date("d"), parse_load_timestamp("t")).collect()
    assert [r[0] for r in got] == [dt.date(2024, 3, 14)] * 4 + [None, None]
    assert [r[1] for r in got] == [dt.datetime(2025, 1, 5, 0, 8, 50), dt.datetime(2025, 1, 5, 0, 8, 31), None, None, None, None]


def test_safe_div_and_utc_dates(spark):
    df = spark.createDataFrame([(1.0, 0.0, 0), (1.0, None, 86399), (3.0, 2.0, -1)], "a double, b double, s long")
    got = df.select(safe_div("a", "b"), utc_date_of_epoch("s")).collect()
    assert [tuple(r) for r in got] == [(None, dt.date(1970, 1, 1)), (None, dt.date(1970, 1, 1)), (1.5, dt.date(1969, 12, 31))]


def test_student_t_and_f():
    assert abs(t_two_sided_p(1.545, 6) - 0.173) < 5e-4
    q = t_quantile(0.975, 6)
    assert abs(938.544 - q * 607.326 - (-547.529)) < 1e-2
    assert abs(938.544 + q * 607.326 - 2424.617) < 1e-2
    assert abs(t_quantile(0.975, 1e6) - 1.959964) < 1e-5
    # F(1, d) upper tail equals the two-sided t tail at sqrt(f).
    assert abs(f_upper_tail(4.0, 1, 10) - t_two_sided_p(2.0, 10)) < 1e-12
    assert f_upper_tail(0.0, 3, 5) == 1.0
    assert math.isclose(t_two_sided_p(0.0, 5), 1.0)
