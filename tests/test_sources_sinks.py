"""File readers and writers: raw exports, landed JSON, per-symbol folders, tables."""

import datetime as dt
import json
import os
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators import quotes as q
from marketlens.operators.joins import join_ignore_case, nearest_date_join
from marketlens.operators.ranking import best_per_group
from marketlens.operators.tables import ColumnRule, enforce_contract, preview, select_numeric, stack_entities
from marketlens.plans.quotes import load_quote_folder
from marketlens.session import checkpoint_dir
from marketlens.sources import files
from marketlens.sources.sinks import append_batches, append_table, rebuild_table, rename_table_column, write_per_symbol

#: Headers and rows of quote files are made up for the tests; fields are read by their place.
HEADER = '\ufeff"Day","Last","First","Top","Bottom","Traded","Move"'


def _write(path, text, newline="\n"):
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text.replace("\n", newline))


def test_many_symbol_folders_are_listed_by_few_tasks(spark, scratch):
    symbols = spark.sparkContext.defaultParallelism + 40
    write_per_symbol(spark.range(symbols).select(F.format_string("s%d", "id").alias("company_name"), F.lit(1.5).alias("stock_price")), f"{scratch}/prices")
    setting = spark.conf.get(files.LISTING_TASKS)
    spark.sparkContext.setJobGroup("listing", "listing")
    try:
        prices = files.read_csv_exports(spark, f"{scratch}/prices", "company_name string, stock_price double")
    finally:
        spark.sparkContext._jsc.clearJobGroup()
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(s.numTasks for s in stages) <= spark.sparkContext.defaultParallelism
    assert {(r.company_name, r.stock_price) for r in prices.collect()} == {(f"s{i}", 1.5) for i in range(symbols)}
    assert spark.conf.get(files.LISTING_TASKS) == setting


def test_read_quote_exports(spark, scratch):
    folder = f"{scratch}/exports"
    os.makedirs(folder)
    _write(f"{folder}/Velmo.csv", HEADER + '\n"2022- 05- 17","4,100.50","4,000.00","4,200.00","3,900.75","12.50K","-3.25%"\n"2022- 05- 16","4,238.24","4,300.00","4,310.00","4,150.00","1.20B","0.00%"', newline="\r\n")
    _write(f"{folder}/.DS_Store", "not a csv")
    got = files.read_quote_exports(spark, folder).orderBy("line_no").collect()
    assert [(r.file_name, r.line_no, r.date_text, r.close_text, r.volume_text, r.change_text) for r in got] == [
        ("Velmo.csv", 1, "2022- 05- 17", "4,100.50", "12.50K", "-3.25%"),
        ("Velmo.csv", 2, "2022- 05- 16", "4,238.24", "1.20B", "0.00%"),
    ]
    rates = spark.createDataFrame([("velmo", "XXX", 0.01)], "symbol string, currency string, usd_per_unit double")
    price = q.usd_prices(files.read_quote_exports(spark, folder), rates).filter("base_date = '2022-05-17'").first()
    assert price.stock_price == 41.01

    six = f"{scratch}/yields"
    os.makedirs(six)
    _write(f"{six}/LOAN5=X.csv", '"Day","Last","First","Top","Bottom","Move"\n"2022- 05- 17","1.234","1.230","1.250","1.200","0.75%"\n')
    row = files.read_quote_exports(spark, six, has_volume=False).first()
    assert (row.file_name, row.volume_text, row.change_text) == ("LOAN5=X.csv", None, "0.75%")

    # Both layouts in one folder, one file without a change on a line.
    for name in ("Velmo.csv", "LOAN5=X.csv"):
        shutil.copyfile(f"{folder if name == 'Velmo.csv' else six}/{name}", f"{scratch}/{name}")
    _write(f"{scratch}/Orbex.csv", HEADER + '\n"2022- 05- 17","7.00","7.00","7.00","7.00","5K",""\n"2022- 05- 16","6.00","6.00","6.00","6.00","4K","1.00%"\n')
    rows = files.read_quote_folder(spark, f"{scratch}/*.csv").collect()
    assert sorted((r.file_name, r.close_text, r.volume_text, r.change_text) for r in rows) == [
        ("LOAN5=X.csv", "1.234", None, "0.75%"), ("Orbex.csv", "6.00", "4K", "1.00%"), ("Orbex.csv", "7.00", "5K", None),
        ("Velmo.csv", "4,100.50", "12.50K", "-3.25%"), ("Velmo.csv", "4,238.24", "1.20B", "0.00%"),
    ]


def test_quote_folder_becomes_one_output_per_symbol(spark, scratch):
    os.makedirs(f"{scratch}/in")
    _write(f"{scratch}/in/Velmo.csv", HEADER + '\n"2022- 05- 17","100","1","1","1","1K","-3.25%"\n"2022- 05- 17","200","1","1","1","1K","0.00%"\n"junk","1","1","1","1","1K","1%"\n')
    rates = spark.createDataFrame([("VELMO", "XXX", 0.5)], "symbol string, currency string, usd_per_unit double")
    day = dt.date(2022, 5, 17)
    for _ in range(2):
        moves = load_quote_folder(f"{scratch}/in", rates, f"{scratch}/out")
    assert sorted(tuple(r) for r in moves.collect()) == [("velmo", day, 50.0, -3.25, -1), ("velmo", day, 100.0, 0.0, 0)]
    assert spark.read.option("header", True).csv(f"{scratch}/out/symbol_part=velmo").count() == 2


def test_read_statement_and_thread_files(spark, scratch):
    # Payloads and comments are made up for the test.
    pay = f"{scratch}/payloads.json"
    body = json.dumps({"quarterlyReports": [{"fiscalDateEnding": "2024-03-31", "totalAssets": "10"}]})
    _write(pay, json.dumps({"payload_id": 1, "company_name": "Velmo", "symbol": "VELM", "kind": "BALANCE_SHEET",
                            "fetched_at": "2025-01-01T00:00:00Z", "body": body}) + "\n")
    row = files.read_statement_files(spark, pay).first()
    assert row.payload_id == 1 and json.loads(row.body)["quarterlyReports"][0]["totalAssets"] == "10"

    th = f"{scratch}/threads.json"
    _write(th, json.dumps({"thread_id": 7, "title": "t", "created_utc": 0,
                           "comments": [{"comment_id": 1, "body": "a"}, {"comment_id": 2, "body": None}, {"comment_id": 3, "body": ""}]}) + "\n")
    got = [tuple(r) for r in files.read_thread_comments(spark, th).orderBy("position").collect()]
    assert got == [(7, 1, 1, "a"), (7, 3, 3, "")]


def test_typed_and_auto_date_csv(spark, scratch):
    path = f"{scratch}/typed.csv"
    _write(path, "base_dt,closing_price\n2024-01-02,1.5\n")
    schema = T.StructType([T.StructField("base_dt", T.DateType()), T.StructField("closing_price", T.DecimalType(10, 3))])
    assert [tuple(r) for r in files.load_typed_csv(spark, path, schema).collect()][0][0] == dt.date(2024, 1, 2)
    auto = f"{scratch}/auto.csv"
    _write(auto, 'ID,BASE_DT\n"1","03/14/2024"\n"2","20240315"\n')
    got = sorted(tuple(r) for r in files.load_csv_auto_dates(spark, auto, ["ID", "BASE_DT"], ["BASE_DT"]).collect())
    assert got == [("1", dt.date(2024, 3, 14)), ("2", dt.date(2024, 3, 15))]


def test_times_are_detected_beside_dates(spark, scratch):
    texts = ["2024-03-14 09:05:06.5", "03/14/2024T9:05", "20240314", "2024/03/14 25:00:00", "soon", "2024-03-14 x"]
    _write(f"{scratch}/times.csv", "LOAD_DT\n" + "\n".join(f'"{t}"' for t in texts) + "\n")
    got = [r[0] for r in files.load_csv_auto_dates(spark, f"{scratch}/times.csv", ["LOAD_DT"], time_columns=["LOAD_DT"]).collect()]
    assert got == [dt.datetime(2024, 3, 14, 9, 5, 6, 500_000), dt.datetime(2024, 3, 14, 9, 5), dt.datetime(2024, 3, 14), None, None, None]


def test_inferred_csv(spark, scratch):
    _write(f"{scratch}/small.csv", "a,b\n1,x\n2,y\n")
    assert files.read_csv_inferred(spark, f"{scratch}/small.csv").dtypes == [("a", "int"), ("b", "string")]


def test_write_per_symbol_replaces_only_written_symbols(spark, scratch):
    out = f"{scratch}/per_symbol"
    a = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "company_name string, stock_price double")
    write_per_symbol(a, out)
    write_per_symbol(spark.createDataFrame([("a", 9.0)], "company_name string, stock_price double"), out)
    back = spark.read.option("header", True).schema("company_name string, stock_price double").csv(out)
    assert sorted((r.company_name, r.stock_price) for r in back.collect()) == [("a", 9.0), ("b", 2.0)]


def test_append_batches_and_tables(spark, scratch):
    df = spark.createDataFrame([(2023, "x"), (2024, "y")], "batch_year int, v string")
    out = f"{scratch}/batches"
    append_batches(df, out, "batch_year")
    append_batches(df.filter("batch_year = 2024"), out, "batch_year")
    assert spark.read.parquet(out).groupBy("batch_year").count().orderBy("batch_year").collect()[1]["count"] == 2

    spark.sql("CREATE DATABASE IF NOT EXISTS test_db")
    t = rebuild_table(spark.createDataFrame([(1, 2.5)], "id bigint, close_price double"), "test_db.vol")
    assert t.count() == 1
    append_table(spark.createDataFrame([("2", "3.5")], "id string, close_price string"), "test_db.vol")
    renamed = rename_table_column(spark, "test_db.vol", "close_price", "closing_price", f"{scratch}/staging")
    assert renamed.columns == ["id", "closing_price"]
    assert sorted(tuple(r) for r in spark.table("test_db.vol").collect()) == [(1, 2.5), (2, 3.5)]


def test_general_table_operators(spark):
    df = spark.createDataFrame([("a", 1, 2.0, "x"), ("b", None, 3.0, "y")], "k string, n int, v double, s string")
    assert select_numeric(df).columns == ["n", "v"]
    checked = enforce_contract(
        df, {"k": ColumnRule("string", nullable=False, max_length=1), "n": ColumnRule("bigint", nullable=False), "s": ColumnRule("date")}
    )
    got = {r.k: list(r.violations) for r in checked.collect()}
    assert got == {"a": ["s:bad_type"], "b": ["n:not_null", "s:bad_type"]}
    stacked = stack_entities({"Velmo": df.select("v"), "Other": df.select("v", "s")}, "company_name")
    assert stacked.count() == 4 and set(stacked.columns) == {"v", "s", "company_name"}
    assert [r.k for r in preview(df, ["k"], 1).collect()] == ["a"]


def test_nearest_join_equals_all_pairs_then_best(spark):
    # The all-pairs form (case-insensitive join, then rank 1 by distance) is the
    # brute-force twin of the nearest-date join.
    D = dt.date
    left = spark.createDataFrame(
        [("Velmo", D(2024, 1, k)) for k in (1, 5, 9, 20)] + [("OTHER", D(2024, 1, 3))], "name string, d date"
    )
    right = spark.createDataFrame(
        [("velmo", D(2024, 1, k), float(k)) for k in (2, 4, 6, 8, 25)] + [("other", D(2024, 1, 1), 1.0), ("other", D(2024, 1, 5), 5.0)],
        "rname string, rd date, v double",
    )
    fast = nearest_date_join(left, right, "name", "d", "rname", "rd", ["v"], matched_date="rd")
    pairs = join_ignore_case(left, right, "name", "rname").withColumn("dist", F.abs(F.datediff("rd", "d")))
    slow = best_per_group(pairs, ["name", "d"], [F.col("dist"), F.col("rd")]).select("name", "d", "rd", "v")
    assert sorted(tuple(r) for r in fast.collect()) == sorted(tuple(r) for r in slow.collect())


def test_least_squares_agrees_with_mllib(spark):
    import numpy as np
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    from marketlens.operators.stats import ols_terms

    rng = np.random.default_rng(4)
    X = rng.normal(size=(80, 3))
    y = 1.0 + X @ np.array([0.5, -2.0, 1.0]) + rng.normal(scale=0.3, size=80)
    df = spark.createDataFrame([(float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(X, y)], "a double, b double, c double, y double")
    ours = {r.indpn_vrbl: r for r in ols_terms(df, "y", ["a", "b", "c"]).collect()}
    model = LinearRegression(featuresCol="f", labelCol="y", solver="normal").fit(VectorAssembler(inputCols=["a", "b", "c"], outputCol="f").transform(df))
    for name, coef, se in zip(["a", "b", "c"], model.coefficients, model.summary.coefficientStandardErrors[:3]):
        assert abs(ours[name].coef_val - coef) < 1e-9 and abs(ours[name].std_err - se) < 1e-9
    assert abs(ours["const"].coef_val - model.intercept) < 1e-9


def test_checkpoint_dir_needs_a_shared_folder_on_a_cluster():
    class _Conf:
        def get(self, key, default=None):
            return default

    class _Context:
        master = "spark://cluster-master:7077"

        def getCheckpointDir(self):
            return None

        def getConf(self):
            return _Conf()

    class _Session:
        sparkContext = _Context()
        conf = _Conf()

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_dir(_Session())


def test_checkpoint_dir_on_a_local_session(spark):
    assert checkpoint_dir(spark)
