"""Write-side jobs: repeated loads, history merges, stored-table renames and reports."""

import glob

from pyspark.sql import functions as F

from marketlens.operators import fundamentals as fu
from marketlens.plans import analysis, fundamentals, sentiment, volatility
from marketlens.sources import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_labelled_load_accumulates_and_quarantines(spark, data_root, scratch):
    d = f"{data_root}/odd"
    first = sentiment.load_labelled_comments(spark, d, "labelled_once", f"{scratch}/q").count()
    again = sentiment.load_labelled_comments(spark, d, "labelled_once", f"{scratch}/q").count()
    assert again == 2 * first == 2 * sentiment.labelled_comment_load(spark, d).count()
    bad = spark.read.parquet(f"{scratch}/q")
    lines = read_table(spark, d, "labelled_comments").count()
    assert bad.count() == 2 * (lines - first)
    assert bad.filter(F.col("id_text") == "ID").count() > 0


def test_statement_history_merge_is_order_free_and_idempotent(spark, data_root):
    reports = fu.history_reports(fundamentals.statement_payload_flatten(spark, f"{data_root}/odd"))
    a, b = reports.randomSplit([0.5, 0.5], seed=9)
    empty = reports.limit(0)
    ab = fu.merge_statement_history(fu.merge_statement_history(empty, a), b)
    ba = fu.merge_statement_history(fu.merge_statement_history(empty, b), a)
    again = fu.merge_statement_history(ab, reports)
    cols = ["company_name", "kind", "fiscal_date", "payload_id", "report_no"]
    assert _rows(ab.select(*cols)) == _rows(ba.select(*cols)) == _rows(again.select(*cols))
    assert ab.count() == fundamentals.statement_history_upsert(spark, f"{data_root}/odd").count()


def test_volatility_store_then_rename(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    spark.sql("CREATE DATABASE IF NOT EXISTS analytics_test")
    stored = volatility.store_and_rename_volatility(spark, d, "analytics_test.volatility", f"{scratch}/staging")
    assert "close_price" not in stored.columns and "closing_price" in stored.columns
    assert _rows(spark.table("analytics_test.volatility")) == _rows(volatility.volatility_table_rename(spark, d))


def test_ratio_csv_and_skipped_companies(spark, data_root, scratch):
    d = f"{data_root}/odd"
    skipped = fundamentals.write_financial_ratios(spark, d, scratch)
    back = spark.read.option("header", True).csv(f"{scratch}/ratios")
    assert back.count() == fundamentals.financial_ratio_build(spark, d).count()
    assert back.columns[:3] == ["company_name", "base_dt", "debt_rt"]
    assert set(r.company_name for r in skipped.collect()) == set(
        r.company_name for r in fundamentals.statement_completeness_gate(spark, d).filter("NOT complete").collect()
    )


def test_regression_reports_put_const_first(spark, data_root, scratch):
    d = f"{data_root}/sf0.01"
    analysis.write_price_ratio_regression(spark, d, f"{scratch}/reg")
    analysis.write_regression_report(spark, d, f"{scratch}/txt")
    for folder in ("reg", "txt"):
        (path,) = glob.glob(f"{scratch}/{folder}/*.csv")
        lines = open(path, encoding="utf-8").read().splitlines()
        assert lines[0].startswith("indpn_vrbl,") and lines[1].startswith("const,") and len(lines) == 10
