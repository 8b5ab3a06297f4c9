"""Tables in the session's catalog: safe rebuilds, the raw schema, and the stored panels."""

import pytest
from pyspark.sql import functions as F

from marketlens.operators.tables import ordered_report
from marketlens.plans import panels, quotes, raw_schema
from marketlens.sources.sinks import rebuild_tables, stage_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_a_failed_rebuild_leaves_the_old_tables(spark):
    # Temporary views of other tests would be listed with every database's tables.
    for view in [t.name for t in spark.catalog.listTables() if t.isTemporary]:
        spark.catalog.dropTempView(view)
    spark.sql("CREATE DATABASE IF NOT EXISTS safe_db")
    old = {f"safe_db.{name}": spark.range(n) for name, n in (("first", 2), ("second", 3))}
    rebuild_tables(old)
    broken = spark.range(5).select(F.raise_error(F.lit("made to fail")).cast("bigint").alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        rebuild_tables({"safe_db.first": spark.range(9), "safe_db.second": broken})
    assert [spark.table(name).count() for name in old] == [2, 3]
    assert {r.tableName for r in spark.sql("SHOW TABLES IN safe_db").collect()} == {"first", "second"}
    # A table may be rebuilt from itself.
    assert rebuild_tables({"safe_db.first": spark.table("safe_db.first").union(spark.range(1))})["safe_db.first"].count() == 3


def test_the_raw_schema_repeats_its_report(spark, data_root):
    first, second = (_rows(raw_schema.raw_schema_rebuild(spark, f"{data_root}/odd", "raw_again")) for _ in range(2))
    assert first == second and len(first) == 7
    assert dict(spark.table("raw_again.ust2y").dtypes)["closing_price"] == "decimal(10,3)"


def test_panels_are_built_from_stored_tables(spark, data_root):
    tables = f"{data_root}/odd"
    correlations = panels.store_yield_correlations(spark, tables, "panels_db")
    assert _rows(correlations) == _rows(panels.yield_equity_correlations(spark, tables))
    assert _rows(spark.table("panels_db.yield_equity_panel")) == _rows(panels.yield_equity_panel(spark, tables))
    market, volatility = panels.store_sentiment_panels(spark, tables, "panels_db")
    assert _rows(market) == _rows(panels.market_sentiment_panel(spark, tables))
    assert _rows(volatility) == _rows(panels.volatility_sentiment_panel(spark, tables))
    typed = quotes.rebuild_typed_quotes(spark, tables, "panels_db")
    assert _rows(typed) == _rows(quotes.typed_quote_load(spark, tables))


def test_staged_tables_and_ordered_reports(spark):
    staged = stage_table(spark.range(5), "staged_numbers")
    assert spark.table("staged_numbers").count() == staged.count() == 5
    assert [r.id for r in ordered_report(staged, ["id"]).collect()] == [0, 1, 2, 3, 4]
