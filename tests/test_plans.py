"""Physical plan properties: no Cartesian products, Python only where intended,
and column pruning down to the Parquet scans."""

import re

import pytest

from marketlens.plans import analysis, forum, fundamentals, panels, quotes, sentiment, volatility

JOBS = {
    "usd_price_export": quotes.usd_price_export,
    "daily_top_movers": quotes.daily_top_movers,
    "typed_quote_load": quotes.typed_quote_load,
    "financial_ratio_build": fundamentals.financial_ratio_build,
    "nearest_price_match": analysis.nearest_price_match,
    "price_ratio_correlations": analysis.price_ratio_correlations,
    "ratio_mean_impute": analysis.ratio_mean_impute,
    "price_ratio_regression": analysis.price_ratio_regression,
    "volatility_history_transform": volatility.volatility_history_transform,
    "daily_positive_share": sentiment.daily_positive_share,
    "labelled_comment_ids": sentiment.labelled_comment_ids,
    "yield_equity_correlations": panels.yield_equity_correlations,
    "market_wide_yield_correlations": panels.market_wide_yield_correlations,
    "thread_comment_listing": forum.thread_comment_listing,
    "thread_comment_cap": forum.thread_comment_cap,
    "comment_vote_labels": forum.comment_vote_labels,
    "comment_sentiment_scoring": forum.comment_sentiment_scoring,
    "approx_daily_commenters": forum.approx_daily_commenters,
}
# Jobs that attach a one-row aggregate (means) to every row.
ONE_ROW_ATTACH = {"ratio_mean_impute", "market_wide_yield_correlations"}
PYTHON_ALLOWED = {"price_ratio_regression": "FlatMapGroupsInPandas", "comment_sentiment_scoring": "ArrowEvalPython"}


def _plan(spark, fn, d):
    df = fn(spark, d)
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_properties(spark, data_root, name):
    plan = _plan(spark, JOBS[name], f"{data_root}/sf0.001")
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan
    if name not in ONE_ROW_ATTACH:
        assert "BroadcastNestedLoopJoin" not in plan
    python_nodes = set(re.findall(r"(MapInPandas|ArrowEvalPython|FlatMapGroupsInPandas)", plan))
    allowed = {PYTHON_ALLOWED[name]} if name in PYTHON_ALLOWED else set()
    assert python_nodes <= allowed


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(spark, quotes.usd_price_export, f"{data_root}/sf0.001")
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    export_scans = [s for s in schemas if "file_name" in s]
    assert export_scans and all("high_text" not in s and "volume_text" not in s and "change_text" not in s for s in export_scans)


def test_listing_has_no_window_over_a_whole_thread(spark, data_root):
    plan = _plan(spark, forum.thread_comment_listing, f"{data_root}/sf0.001")
    # Ranks come from the checkpointed, range-sorted numbering (partition and
    # position tags), not from a window partitioned by thread.
    assert "_ml_pid" in plan and "_ml_idx" in plan
    assert not re.search(r"Window \[row_number\(\)[^\n]*partitionBy=\[thread_id", plan)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_lead_lag_offset_one_is_the_next_day_pairing(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    by_offset = {r.offset_days: r for r in panels.sentiment_lead_lag_correlation(spark, d).collect()}
    assert sorted(by_offset) == list(panels.LEAD_LAG_DAYS)
    next_day = panels.sentiment_next_day_correlation(spark, d).collect()[0]
    assert by_offset[1].paired_days == next_day.paired_days
    assert abs(by_offset[1].correlation - next_day.correlation) < 1e-12
