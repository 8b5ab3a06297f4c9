"""Tables stored as folders, stopped first writes, junk numbers and broken contracts."""

import os

import pytest
from pyspark.sql import functions as F

from marketlens.functions.parsing import lower_each, parse_number, parse_percent
from marketlens.operators import forum as fo
from marketlens.operators import fundamentals as fu
from marketlens.operators.tables import ColumnRule, enforce_contract
from marketlens.streaming.ingest import table_stream
from marketlens.streaming.partitioned import hash_bucket, read_table, upsert


def test_streams_read_single_files_and_folders(spark, scratch):
    rows = spark.range(10).repartition(3)
    rows.write.parquet(f"{scratch}/folder.parquet")
    rows.toPandas().to_parquet(f"{scratch}/single.parquet")
    for name in ("folder", "single"):
        stream = table_stream(spark, scratch, name).writeStream.format("memory").queryName(f"read_{name}").trigger(availableNow=True)
        stream.option("checkpointLocation", f"{scratch}/state-{name}").start().awaitTermination()
        assert spark.table(f"read_{name}").count() == 10


def test_upsert_starts_again_after_a_stopped_first_write(spark, scratch):
    root = f"{scratch}/table"
    os.makedirs(f"{root}/.spark-staging-1")
    assert read_table(spark, root) is None
    upsert(spark.range(3), root, lambda df: hash_bucket("id", 2), lambda old, new: old.unionByName(new).distinct())
    assert read_table(spark, root).count() == 3


def test_only_plain_numbers_are_read(spark):
    texts = spark.createDataFrame([(x,) for x in ("2,655.28", "12d", "NaN", "Infinity", "-", "-1.5%")], "t string")
    assert [r[0] for r in texts.select(parse_number("t")).collect()] == [2655.28, None, None, None, None, None]
    assert texts.select(parse_percent("t")).collect()[5][0] == -1.5


def test_a_strict_contract_fails_on_a_broken_row(spark):
    rows = spark.createDataFrame([("1",), ("x",)], "n string")
    rule = {"n": ColumnRule("int")}
    assert enforce_contract(rows.where(F.col("n") == "1"), rule, strict=True).count() == 1
    with pytest.raises(Exception, match="contract violated"):
        enforce_contract(rows, rule, strict=True).count()


def test_a_body_is_one_object_and_nothing_else(spark):
    # Bodies are made up for the test.
    bodies = {
        1: '{"quarterlyReports": [{"a": "1", "B": null}]}', 2: ' \n{"quarterlyReports": [] } \n', 3: '{"quarterlyReports": [{"a": "1"}]} trailing',
        4: '{"quarterlyReports": [{"a": "1"}]}{}', 5: '{"quarterlyReports": [{"a": "1"}, 7]}', 6: '{"quarterlyReports": {"a": "1"}}', 7: '{"Note": "later"}',
        8: '{"quarterlyReports": [{"a"', 9: '[{"quarterlyReports": []}]', 10: "", 11: '{"Note": "later"} x',
    }
    payloads = spark.createDataFrame([(i, "Velmo", "CASH_FLOW", None, b) for i, b in bodies.items()], "payload_id long, company_name string, kind string, fetched_at timestamp, body string")
    parsed = fu.parse_payloads(payloads)
    assert sorted((r.payload_id, r.report_no, r.fields) for r in fu.flatten_reports(parsed).collect() if r.payload_id != 5) == [(1, 0, {"a": "1", "B": None})]
    assert fu.flatten_reports(parsed).filter("payload_id = 5").count() == 2
    reasons = {r.payload_id: (r.reason, r.message) for r in fu.quarantine_payloads(parsed).collect()}
    assert reasons == {6: ("no_quarterly_reports", None), 7: ("no_quarterly_reports", "later"), **dict.fromkeys((3, 4, 8, 9, 10, 11), ("malformed_json", None))}


def test_lower_case_keeps_one_character_for_one(spark):
    texts = ["\u0130\u03a3 \u039f\u03a3 A\u00c9", "\u0130\u0130\u03a3\u03a3", "\U0001f680 MOON", "", None]
    lowered = spark.createDataFrame([(t,) for t in texts], "t string").select(lower_each("t"))
    assert [r[0] for r in lowered.collect()] == ["i\u03c3 \u03bf\u03c3 a\u00e9", "ii\u03c3\u03c3", "\U0001f680 moon", "", None]
    assert "translate(" not in lowered._jdf.queryExecution().optimizedPlan().toString()


def test_an_empty_name_is_a_commenter(spark):
    comments = spark.createDataFrame([(1, 0, ""), (1, 0, "a"), (1, 0, None)], "thread_id long, created_utc long, author string")
    threads = spark.createDataFrame([(1, "f")], "thread_id long, forum string")
    assert fo.approx_commenters(comments, threads).first().commenters_est == pytest.approx(2, rel=0.05)
