"""Correlations, imputation and least squares against NumPy on hand-built rows."""

import numpy as np
import pytest

from marketlens.operators import stats


def test_gap_correlation_known_answer(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 7.0), (10.0, None), (None, 9.0)], "x double, y double")
    row = df.agg(stats.gap_correlation("x", "y").alias("g"), stats.pearson("y", "x").alias("p")).first()
    assert abs(row.g - 0.315135) < 1e-6
    assert abs(row.p - 0.993399) < 1e-6


def test_pearson_null_rules(spark):
    df = spark.createDataFrame([(1.0, 5.0, None, 1.0), (2.0, 5.0, 3.0, 2.0), (3.0, 5.0, None, None)], "a double, c double, one double, b double")
    row = df.agg(stats.pearson("a", "c").alias("const"), stats.pearson("a", "one").alias("single"), stats.pearson("a", "b").alias("two")).first()
    assert row.const is None and row.single is None and abs(row.two - 1.0) < 1e-12


def test_correlation_matrix_is_symmetric_with_unit_diagonal(spark):
    rng = np.random.default_rng(1)
    data = rng.normal(size=(60, 3))
    rows = [tuple(float(v) if rng.random() > 0.1 else None for v in r) for r in data]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    m = {(r.variable_1, r.variable_2): r for r in stats.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(m) == 9
    for a in "abc":
        assert abs(m[(a, a)].correlation - 1.0) < 1e-12
        for b in "abc":
            assert m[(a, b)].correlation == pytest.approx(m[(b, a)].correlation)
            assert m[(a, b)].paired_rows == m[(b, a)].paired_rows


def test_impute_mean_fills_each_column(spark):
    df = spark.createDataFrame([("x", 1.0, None), ("x", 3.0, None), ("y", None, None)], "k string, a double, b double")
    got = sorted(tuple(r) for r in stats.impute_mean(df, ["a", "b"]).collect())
    assert got == [("x", 1.0, None), ("x", 3.0, None), ("y", 2.0, None)]
    per = sorted(tuple(r) for r in stats.impute_mean(df, ["a"], group_by=["k"]).collect())
    assert per == [("x", 1.0, None), ("x", 3.0, None), ("y", None, None)]


def _fit(spark, X, y, group=None):
    cols = [f"x{i}" for i in range(X.shape[1])]
    rows = [(float(t), *map(float, r)) for t, r in zip(y, X)]
    df = spark.createDataFrame(rows, "y double, " + ", ".join(f"{c} double" for c in cols))
    return stats.ols_terms(df, "y", cols).orderBy("indpn_vrbl").collect(), stats.ols_fit_summary(df, "y", cols).first(), cols


def test_ols_matches_numpy(spark):
    rng = np.random.default_rng(11)
    n, k = 40, 3
    X = rng.normal(size=(n, k))
    y = 2.0 + X @ np.array([1.5, -0.7, 0.2]) + rng.normal(scale=0.5, size=n)
    terms, fit, cols = _fit(spark, X, y)
    A = np.column_stack([np.ones(n), X])
    beta, *_ = np.linalg.lstsq(A, y, rcond=None)
    res = y - A @ beta
    s2 = res @ res / (n - k - 1)
    se = np.sqrt(s2 * np.diag(np.linalg.inv(A.T @ A)))
    by = {r.indpn_vrbl: r for r in terms}
    for name, b, s in zip(["const", *cols], beta, se):
        assert by[name].coef_val == pytest.approx(b, rel=1e-9, abs=1e-9)
        assert by[name].std_err == pytest.approx(s, rel=1e-9)
        assert by[name].n_obs == n
    r2 = 1 - res @ res / ((y - y.mean()) ** 2).sum()
    assert fit.r_squared == pytest.approx(r2, rel=1e-10)
    assert fit.df_resid == n - k - 1 and fit.df_model == k


def test_ols_null_when_collinear_or_too_few_rows(spark):
    rng = np.random.default_rng(2)
    X = rng.normal(size=(20, 2))
    X = np.column_stack([X, X[:, 0] + X[:, 1]])
    terms, fit, _ = _fit(spark, X, rng.normal(size=20))
    assert all(r.coef_val is None for r in terms) and fit.r_squared is None and fit.df_resid is None
    terms, fit, _ = _fit(spark, rng.normal(size=(4, 3)), rng.normal(size=4))
    assert all(r.std_err is None for r in terms) and fit.n_obs == 4


def test_null_counts(spark):
    df = spark.createDataFrame([(None, 1.0), (2.0, None), (None, None)], "a double, b double")
    got = sorted(tuple(r) for r in stats.null_counts(df, ["a", "b"]).collect())
    assert got == [("a", 2, 3), ("b", 2, 3)]
