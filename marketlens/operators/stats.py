"""Correlation, missing-value profiles, mean imputation and least squares.

Everything is reduced to one aggregation pass of per-group moments (counts,
means, co-moments) that Spark computes with partial aggregation; only those
few numbers per group are combined afterwards, on executors. No row ever
reaches the Spark driver and no unpartitioned window is used.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.distributions import f_upper_tail, t_quantile, t_two_sided_p


def _d(c: str) -> Column:
    return F.col(c).cast("double")


def pearson(y: str, x: str) -> Column:
    """Pairwise-complete Pearson coefficient of two columns as an aggregate.

    NULL when fewer than two complete pairs exist or either variance over them
    is zero (where ``corr`` would fail or return NaN).
    """
    n = F.regr_count(_d(y), _d(x))
    sxx, syy, sxy = F.regr_sxx(_d(y), _d(x)), F.regr_syy(_d(y), _d(x)), F.regr_sxy(_d(y), _d(x))
    return F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def paired_count(y: str, x: str) -> Column:
    return F.regr_count(_d(y), _d(x))


def gap_correlation(x: str, y: str) -> Column:
    """Correlation that centres and scales each column on all of its own values.

    S_xy sums (x - mean_x)(y - mean_y) over complete pairs, while each mean and
    each sum of squares uses every non-null value of its own column. Written
    as pair co-moment + n_pairs·(pair mean offsets), which Spark aggregates in
    one numerically stable pass. NULL when no pair exists or a denominator is 0.
    """
    xd, yd = _d(x), _d(y)
    n_pair = F.regr_count(yd, xd)
    s_pair = F.regr_sxy(yd, xd)
    shift = n_pair * (F.regr_avgx(yd, xd) - F.avg(xd)) * (F.regr_avgy(yd, xd) - F.avg(yd))
    ss_x = F.var_pop(xd) * F.count(xd)
    ss_y = F.var_pop(yd) * F.count(yd)
    den = ss_x * ss_y
    return F.when((n_pair > 0) & (den > 0), (s_pair + shift) / F.sqrt(den))


def _pairs_long(df: DataFrame, pairs: Sequence[tuple[str, str]], group_by: Sequence[str]) -> DataFrame:
    """One row per input row and variable pair: (group..., variable_1, variable_2, _a, _b).

    Keeping pairs as rows lets one narrow aggregation (four moments) serve any
    number of pairs, instead of an aggregate expression per pair and moment.
    """
    arr = F.array(*[
        F.struct(F.lit(a).alias("variable_1"), F.lit(b).alias("variable_2"), _d(a).alias("_a"), _d(b).alias("_b"))
        for a, b in pairs
    ])
    return df.select(*group_by, F.explode(arr).alias("_p")).select(*group_by, "_p.*")


def _pair_stats(df: DataFrame, pairs: Sequence[tuple[str, str]], group_by: Sequence[str]) -> DataFrame:
    if not group_by:
        # A row of NULLs pairs with nothing, and gives every pair its row even if ``df`` is empty.
        names = dict.fromkeys(c for pair in pairs for c in pair)
        nothing = df.sparkSession.range(1).select(*[F.lit(None).cast("double").alias(c) for c in names])
        df = df.select(*[_d(c).alias(c) for c in names]).unionByName(nothing)
    long = _pairs_long(df, pairs, group_by)
    return long.groupBy(*group_by, "variable_1", "variable_2").agg(
        paired_count("_a", "_b").alias("paired_rows"), pearson("_a", "_b").alias("correlation")
    )


def correlate_with(df: DataFrame, target: str, variables: Sequence[str], group_by: Sequence[str] = ()) -> DataFrame:
    """Rows of (group..., variable_2, paired_rows, correlation) of ``target`` with each variable."""
    stats_ = _pair_stats(df, [(target, v) for v in variables], group_by)
    return stats_.select(*group_by, "variable_2", "paired_rows", "correlation")


def correlation_matrix(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """All ordered pairs of variables with paired row counts and Pearson coefficients.

    Each unordered pair is one group of a single aggregation; its result is then
    listed in both orders.
    """
    half = _pair_stats(df, [(a, b) for i, a in enumerate(variables) for b in variables[i:]], ())
    order = lambda first, second: F.struct(F.col(first).alias("variable_1"), F.col(second).alias("variable_2"))
    both = F.array_distinct(F.array(order("variable_1", "variable_2"), order("variable_2", "variable_1")))
    return half.select(F.explode(both).alias("_o"), "paired_rows", "correlation").select("_o.*", "paired_rows", "correlation")


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Missing values per column: column_name, null_count, row_count."""
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    rows = F.explode(
        F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"), F.col("_rows").alias("row_count"))
            for i, c in enumerate(columns)
        ])
    ).alias("r")
    return wide.select(rows).select("r.*")


def impute_mean(df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()) -> DataFrame:
    """Replace NULLs in ``columns`` by the mean of the column's non-null values.

    Whole-table means are one aggregated row joined to every row (a one-row
    broadcast). The means come from the same plan as the rows, so Spark reuses
    its exchanges and the upstream work runs once; a scalar subquery would run
    it a second time. Per-group means join on the group key. A column with no
    values stays NULL.
    """
    means = df.groupBy(*group_by).agg(*[F.avg(_d(c)).alias(f"_mean_{c}") for c in columns])
    if group_by:
        joined = df.join(means, on=list(group_by), how="left")
    else:
        joined = df.crossJoin(F.broadcast(means))
    out = joined
    for c in columns:
        out = out.withColumn(c, F.coalesce(_d(c), F.col(f"_mean_{c}")))
    return out.drop(*[f"_mean_{c}" for c in columns])


def attach_means(df: DataFrame, columns: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Put each column's whole-table mean of non-null values on every row (a one-row broadcast)."""
    means = df.agg(*[F.avg(_d(c)).alias(n) for c, n in zip(columns, names)])
    return df.crossJoin(F.broadcast(means))


# ---------------------------------------------------------------- least squares

TERM_SCHEMA = T.StructType(
    [
        T.StructField("indpn_vrbl", T.StringType()),
        T.StructField("coef_val", T.DoubleType()),
        T.StructField("std_err", T.DoubleType()),
        T.StructField("t_stat", T.DoubleType()),
        T.StructField("p_val", T.DoubleType()),
        T.StructField("lower_95", T.DoubleType()),
        T.StructField("upper_95", T.DoubleType()),
    ]
)

FIT_SCHEMA = T.StructType(
    [
        T.StructField("n_obs", T.LongType()),
        T.StructField("df_model", T.IntegerType()),
        T.StructField("df_resid", T.LongType()),
        T.StructField("r_squared", T.DoubleType()),
        T.StructField("adj_r_squared", T.DoubleType()),
        T.StructField("f_stat", T.DoubleType()),
        T.StructField("f_p_val", T.DoubleType()),
    ]
)


def ols_moments(df: DataFrame, target: str, features: Sequence[str], group_by: Sequence[str] = ()) -> DataFrame:
    """Per group and pair (i <= j) of (target, features): the moments of the data
    with each NULL replaced by its column's mean in the group (mean imputation).

    A filled value sits at its column's mean and adds nothing to a centred
    co-moment, so the imputed co-moment of i and j is the co-moment over rows
    where both are present, centred on each column's mean over all its values:
    regr_sxy + n_pairs·(pair mean of i − mean of i)(pair mean of j − mean of j).
    Complete data is unchanged. Returns the group's row count ``_n``, the value
    count ``_k`` and mean ``_m`` of column i, and the population co-moment
    ``_c``: one narrow aggregation over the pairs in long form, aggregated
    partially on the map side.
    """
    cols = [target, *features]
    pairs = []
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            pairs.append(F.struct(F.lit(i).alias("_i"), F.lit(j).alias("_j"), _d(cols[i]).alias("_a"), _d(cols[j]).alias("_b")))
    long = df.select(*group_by, F.explode(F.array(*pairs)).alias("_p")).select(*group_by, "_p.*")
    # Every input row lands in every pair's group, so avg(_a) and avg(_b) there
    # are the means of columns i and j over all their values.
    per_pair = long.groupBy(*group_by, "_i", "_j").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count("_a").alias("_k"),
        F.avg("_a").alias("_m"),
        F.avg("_b").alias("_mj"),
        F.regr_count("_b", "_a").alias("_np"),
        F.regr_sxy("_b", "_a").alias("_sp"),
        F.regr_avgx("_b", "_a").alias("_ai"),
        F.regr_avgy("_b", "_a").alias("_aj"),
    )
    comoment = F.col("_sp") + F.col("_np") * (F.col("_ai") - F.col("_m")) * (F.col("_aj") - F.col("_mj"))
    return per_pair.select(
        *group_by, "_i", "_j", "_n", "_k", "_m",
        F.when(F.col("_np") > 0, comoment / F.col("_n")).alias("_c"),
    )


def _solve(moments: pd.DataFrame, k: int) -> tuple[list[tuple], tuple]:
    """OLS with intercept from the moments of (y, x1..xk) for one group.

    Returns per-term rows (const first) and the fit summary. Statistics are
    NULL when n <= k + 1, a column has no values, or the design lacks full rank.
    """
    p = k + 1
    n = int(moments["_n"].max())
    moments = moments[moments["_n"] > 0]
    df_resid = n - p
    nulls_terms = [(None,) * 6] * p
    empty_fit = (n, k, None, None, None, None, None)
    diag = moments[moments["_i"] == moments["_j"]].set_index("_i")
    counts = [diag["_k"].get(i) for i in range(p)]
    if n <= p or any(c is None or pd.isna(c) or c == 0 for c in counts):
        return nulls_terms, empty_fit
    cov = np.full((p, p), np.nan)
    for i, j, c in zip(moments["_i"], moments["_j"], moments["_c"]):
        cov[int(i), int(j)] = cov[int(j), int(i)] = np.nan if c is None else float(c)
    if np.isnan(cov).any():
        return nulls_terms, empty_fit
    means = np.array([float(diag["_m"][i]) for i in range(p)])
    sxx = cov[1:, 1:] * n
    sxy = cov[1:, 0] * n
    syy = cov[0, 0] * n
    scale = np.sqrt(np.diag(sxx))
    if np.any(scale == 0):
        return nulls_terms, empty_fit
    corr = sxx / np.outer(scale, scale)
    if np.linalg.matrix_rank(corr) < k:
        return nulls_terms, empty_fit
    inv = np.linalg.inv(corr) / np.outer(scale, scale)
    beta = inv @ sxy
    xbar = means[1:]
    const = means[0] - beta @ xbar
    rss = max(syy - beta @ sxy, 0.0)
    s2 = rss / df_resid
    var_beta = s2 * np.diag(inv)
    var_const = s2 * (1.0 / n + xbar @ inv @ xbar)
    coefs = [const, *beta.tolist()]
    ses = [math.sqrt(max(var_const, 0.0)), *[math.sqrt(max(v, 0.0)) for v in var_beta]]
    q = t_quantile(0.975, df_resid)
    terms = []
    for c, se in zip(coefs, ses):
        if se > 0:
            t = c / se
            terms.append((float(c), float(se), float(t), float(t_two_sided_p(t, df_resid)), float(c - q * se), float(c + q * se)))
        else:
            terms.append((float(c), float(se), None, None, float(c), float(c)))
    if syy > 0:
        r2 = 1.0 - rss / syy
        adj = 1.0 - (1.0 - r2) * (n - 1) / df_resid
        if r2 < 1.0:
            f = (r2 / k) / ((1.0 - r2) / df_resid)
            fit = (n, k, df_resid, float(r2), float(adj), float(f), float(f_upper_tail(f, k, df_resid)))
        else:
            fit = (n, k, df_resid, float(r2), float(adj), None, None)
    else:
        fit = empty_fit
    return terms, fit


def _grouped(moments: DataFrame, group_by: Sequence[str]):
    if group_by:
        return moments.groupBy(*group_by), list(group_by)
    # The pooled model has a result for an empty table too, so one group always exists.
    nothing = moments.sparkSession.range(1).select(*[F.lit(0).cast(f.dataType).alias(f.name) for f in moments.schema.fields])
    return moments.unionByName(nothing).withColumn("_all", F.lit(0)).groupBy("_all"), []


def ols_terms(df: DataFrame, target: str, features: Sequence[str], group_by: Sequence[str] = ()) -> DataFrame:
    """Least-squares fit of ``target`` on ``features`` with an intercept, per group.

    One row per group and term ('const' first): coefficient, standard error,
    t statistic, two-sided p-value and 95% interval (Student t, n - k - 1
    degrees of freedom), plus n_obs. The moments are aggregated by Spark; each
    group's small k×k system is solved inside a task from its moment rows.
    """
    k = len(features)
    names = ["const", *features]
    moments = ols_moments(df, target, features, group_by)
    grouped, keys = _grouped(moments, group_by)
    schema = T.StructType([*[moments.schema[g] for g in keys], T.StructField("n_obs", T.LongType()), *TERM_SCHEMA.fields])

    def solve_group(pdf: pd.DataFrame) -> pd.DataFrame:
        terms, _fit = _solve(pdf, k)
        key = [pdf[g].iloc[0] for g in keys]
        n = int(pdf["_n"].max())
        return pd.DataFrame([(*key, n, name, *t) for name, t in zip(names, terms)], columns=schema.fieldNames())

    return grouped.applyInPandas(solve_group, schema)


def linear_predictions(train: DataFrame, rows: DataFrame, target: str, features: Sequence[str], name: str = "prediction") -> DataFrame:
    """``rows`` with the value that a model fitted to ``train`` alone gives each of them.

    A missing feature takes its mean over ``train``, in both tables. The fit is that of
    ``ols_terms``; where it has no coefficients, every prediction is NULL. The model is
    one row of coefficients and means, sent to every task.
    """
    terms = ols_terms(train, target, features)
    one = lambda term: F.max(F.when(F.col("indpn_vrbl") == term, F.col("coef_val")))
    model = terms.agg(one("const").alias("_const"), *[one(f).alias(f"_coef_{f}") for f in features])
    means = train.agg(*[F.avg(_d(f)).alias(f"_mean_{f}") for f in features])
    value = F.col("_const")
    for f in features:
        value = value + F.col(f"_coef_{f}") * F.coalesce(_d(f), F.col(f"_mean_{f}"))
    return rows.crossJoin(F.broadcast(model.crossJoin(means))).select(*[F.col(c) for c in rows.columns], value.alias(name))


def ols_fit_summary(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """Overall fit of the pooled model: n, degrees of freedom, R², adjusted R², F and its p-value."""
    k = len(features)
    grouped, _ = _grouped(ols_moments(df, target, features), ())

    def solve_group(pdf: pd.DataFrame) -> pd.DataFrame:
        _terms, fit = _solve(pdf, k)
        return pd.DataFrame([fit], columns=FIT_SCHEMA.fieldNames())

    return grouped.applyInPandas(solve_group, FIT_SCHEMA)
