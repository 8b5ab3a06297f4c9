"""Distributed union-find: connected components of an edge list.

Every round makes each node's neighbours point to the smallest node known near
it, first for larger neighbours, then for smaller ones. All nodes end up
pointing at their component's smallest member after about log(n) rounds. Each
round is two grouped minima and two joins on pairs of ids, written to the shared
folder, so nothing is collected and a lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.staging import Stage


def connected_components(edges: DataFrame, stage: Stage, left: str = "a", right: str = "b") -> DataFrame:
    """Columns ``id`` and ``component`` (the smallest reachable id) for every linked id.

    ``edges`` holds pairs of ids in any order, with or without repeats; a pair of
    equal ids and a pair with a null are ignored. Ids without a link are absent.
    """
    a, b = F.col(left), F.col(right)
    links = edges.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    renew = stage.versions("links")
    links = renew(links)
    before = None
    while True:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = both.groupBy("high").agg(F.min("low").alias("found")).select("high", F.least("high", "found").alias("least"))
        larger = both.join(smallest, "high").where(F.col("low") > F.col("high"))
        larger = larger.select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()
        roots = larger.groupBy("high").agg(F.min("low").alias("least"))
        pairs = larger.join(roots, "high")
        turned = pairs.select(F.explode(F.array(F.struct(F.col("high"), F.col("least")), F.struct(F.col("low").alias("high"), F.col("least")))).alias("e"))
        links = renew(turned.select("e.high", F.col("e.least").alias("low")).where(F.col("high") != F.col("low")).distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("high").alias("id"), F.col("low").alias("component"))
        before = state
