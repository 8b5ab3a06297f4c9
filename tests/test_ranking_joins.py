"""Balanced row numbering, partial top-n and date joins against brute force."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.operators.joins import align_on_spine, nearest_date_join, next_date_match
from marketlens.operators.ranking import number_rows, top_n_per_group


def test_number_rows_equals_row_number_with_a_hot_group(spark):
    rnd = random.Random(3)
    # One group holds most rows, several groups are tiny, one key is NULL.
    rows = [("hot", rnd.randint(0, 50), i) for i in range(3000)]
    rows += [(f"g{i % 7}", rnd.randint(0, 5), 10000 + i) for i in range(200)]
    rows += [(None, 1, 20000), (None, 0, 20001)]
    df = spark.createDataFrame(rows, "g string, pos int, id long").repartition(6)
    got = number_rows(df, [F.col("pos"), F.col("id")], partition_by=["g"], name="rn")
    w = Window.partitionBy("g").orderBy("pos", "id")
    want = df.withColumn("rn", F.row_number().over(w))
    key = lambda r: (r.g or "", r.g is None, r.pos, r.id, r.rn)
    assert sorted(got.collect(), key=key) == sorted(want.collect(), key=key)


def test_number_rows_without_groups_is_a_dense_sequence(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("k")).repartition(5)
    got = number_rows(df, [F.col("k")], name="rn").collect()
    assert sorted((r.k, r.rn) for r in got) == [(i, i + 1) for i in range(5000)]


def test_top_n_per_group_keeps_first_n(spark):
    rows = [("t1", p, p) for p in range(1, 400)] + [("t2", 1, 1)]
    df = spark.createDataFrame(rows, "g string, pos int, id long")
    got = top_n_per_group(df, ["g"], [F.col("pos"), F.col("id")], 300, name="r")
    counts = {r.g: r["count"] for r in got.groupBy("g").count().collect()}
    assert counts == {"t1": 300, "t2": 1}
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def _brute_nearest(left, right):
    out = []
    for name, d, payload in left:
        if name is None or d is None:
            continue
        cands = [(abs((rd - d).days), rd, v) for rn, rd, v in right if rn is not None and rd is not None and rn.lower() == name.lower()]
        if not cands:
            continue
        cands.sort(key=lambda c: (c[0], c[1]))
        out.append((name, d, payload, cands[0][1], cands[0][2]))
    return sorted(out)


def test_nearest_date_join_against_all_pairs(spark):
    D = dt.date
    left = [
        ("Velmo", D(2023, 10, 29), 1),  # between 10-27 and 10-30: forward match wins
        ("VELMO", D(2023, 10, 28), 2),  # equal distance: earlier date wins
        ("Velmo", D(2023, 10, 27), 3),  # exact hit
        ("Velmo", D(2024, 3, 31), 4),   # after the last price
        ("Nobody", D(2023, 1, 1), 5),   # company without prices
        (None, D(2023, 1, 1), 6),
        ("Velmo", None, 7),
    ]
    right = [("velmo", D(2023, 10, 27), 10.0), ("velmo", D(2023, 10, 30), 11.0), ("velmo", D(2023, 12, 29), 12.0), ("other", D(2023, 10, 29), 99.0)]
    rnd = random.Random(5)
    for _ in range(150):
        left.append((rnd.choice(["Velmo", "Other", "OTHER"]), D(2023, 1, 1) + dt.timedelta(days=rnd.randint(0, 400)), 100 + len(left)))
    for k in range(120):
        right.append(("other", D(2023, 1, 2) + dt.timedelta(days=3 * k + 1), float(k)))
    ldf = spark.createDataFrame(left, "name string, d date, payload int")
    rdf = spark.createDataFrame(right, "rname string, rd date, v double")
    got = nearest_date_join(ldf, rdf, "name", "d", "rname", "rd", ["v"], matched_date="md")
    rows = sorted(tuple(r) for r in got.select("name", "d", "payload", "md", "v").collect())
    assert rows == _brute_nearest(left, right)
    first = {r[2]: r for r in rows}
    assert first[1][3] == D(2023, 10, 30) and first[2][3] == D(2023, 10, 27) and first[4][3] == D(2023, 12, 29)


def test_next_date_match_is_strictly_after(spark):
    D = dt.date
    left = spark.createDataFrame([(D(2024, 1, 5), 1), (D(2024, 1, 6), 2), (D(2024, 1, 8), 3), (D(2024, 1, 9), 4)], "d date, k int")
    right = spark.createDataFrame([(D(2024, 1, 5), 0.5), (D(2024, 1, 8), 0.8)], "t date, v double")
    got = sorted(tuple(r) for r in next_date_match(left, "d", right, "t", ["v"], matched_date="m").collect())
    assert got == [(D(2024, 1, 5), 1, D(2024, 1, 8), 0.8), (D(2024, 1, 6), 2, D(2024, 1, 8), 0.8)]


def test_align_on_spine_keeps_spine_dates_only(spark):
    D = dt.date
    rows = [("s", D(2024, 1, 1), 1.0), ("a", D(2024, 1, 1), 2.0), ("a", D(2024, 1, 2), 3.0), ("s", D(2024, 1, 3), 4.0)]
    df = spark.createDataFrame(rows, "k string, d date, v double")
    got = sorted(tuple(r) for r in align_on_spine(df, "k", "d", "v", "s", ["s", "a"], ["s_v", "a_v"]).collect())
    assert got == [(D(2024, 1, 1), 1.0, 2.0), (D(2024, 1, 3), 4.0, None)]


def test_next_date_match_across_years_against_brute_force(spark):
    rnd = random.Random(1)
    start = dt.date(2022, 1, 1)
    left = sorted({start + dt.timedelta(days=rnd.randint(0, 1100)) for _ in range(400)})
    right = sorted({start + dt.timedelta(days=rnd.randint(30, 1000)) for _ in range(60)}) + [dt.date(2025, 6, 1)]
    L = spark.createDataFrame([(d,) for d in left], "d date")
    R = spark.createDataFrame([(d, float(i)) for i, d in enumerate(right)], "t date, v double")
    got = sorted((r.d, r.m) for r in next_date_match(L, "d", R, "t", ["v"], matched_date="m").collect())
    want = sorted((d, min(t for t in right if t > d)) for d in left if any(t > d for t in right))
    assert got == want


def test_number_rows_spreads_a_hot_group_over_tasks(spark):
    # 90% of the rows share one group; the numbering sort must still split it.
    # Partition coalescing is switched off so this small input keeps the
    # partition layout a large one would have.
    rows = [("hot", i % 1000, i) for i in range(9000)] + [(f"g{i}", 0, 100000 + i) for i in range(1000)]
    df = spark.createDataFrame(rows, "g string, pos int, id long").repartition(8)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        numbered = number_rows(df, [F.col("pos"), F.col("id")], partition_by=["g"], name="rn")
        tasks = numbered.filter("g = 'hot'").select(F.spark_partition_id().alias("p")).distinct().count()
        ranks = sorted(r.rn for r in numbered.filter("g = 'hot'").select("rn").collect())
    finally:
        spark.conf.set(key, before)
    assert tasks > 1
    assert ranks == list(range(1, 9001))
