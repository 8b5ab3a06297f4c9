"""Exact search for the largest inner products, bucket by bucket of vector length.

Vectors are sorted by length and stored in buckets. The bucket of the longest ones
gives every query a score that its results must reach. Tiles then pair many buckets
with many queries; each goes through its buckets from the longest vectors down and
raises the needed scores on the way. Divided by the lengths, a needed score is the
cosine a bucket's vectors must have: above 1 the bucket is skipped, near 1 one
coordinate of the direction already rules most vectors out, and otherwise only the
bucket's shorter vectors are left aside. What remains is multiplied out exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.staging import Stage

#: Vectors in a bucket and queries in a block.
BUCKET, QUERIES = 4096, 512
#: Cosine from which a bucket is pruned by a coordinate instead of by length.
COORDINATE_COSINE = 0.8
#: Tiles of buckets that a small table is dealt to, and the largest tile: its buckets and its blocks of queries.
TILES, TILE_BUCKETS, TILE_QUERIES = 64, 64, 256
#: Up to which size floating-point numbers hold every integer.
_EXACT = {np.float32: 2.0**24, np.float64: 2.0**53}
_BLOCK = "block long, longest double, ids binary, vectors binary, width int, size int"


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """``id`` and integer ``vector`` rows, the longest first, as blocks of at most ``size`` rows."""
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    ordered = rows.withColumn("length", length).repartitionByRange(F.col("length").desc(), "id").sortWithinPartitions(F.col("length").desc(), "id")

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                vectors = _narrow(part.column("vector").flatten().to_numpy())
                row = [number, part.column("length")[0].as_py(), part.column("id").to_numpy().tobytes(), vectors.tobytes()]
                number += 1
                counts = [pa.array([x], pa.int32()) for x in (vectors.itemsize, part.num_rows)]
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row] + counts, ["block", "longest", "ids", "vectors", "width", "size"])

    return ordered.mapInArrow(block, _BLOCK)


def _narrow(vectors: np.ndarray) -> np.ndarray:
    """The same integers in the smallest type that holds them all."""
    fits = (t for t in (np.int16, np.int32) if len(vectors) and np.iinfo(t).min <= vectors.min() and vectors.max() <= np.iinfo(t).max)
    return vectors.astype(next(fits, np.int64))


def _matrix(ids: bytes, vectors: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(vectors, f"i{width}").reshape(len(ids), -1).astype(np.int64)


def _candidates(query: np.ndarray, unit: np.ndarray, directions: np.ndarray, cosine: float) -> np.ndarray:
    """Rows whose direction may lie within the angle of ``cosine`` around the query, judged by its largest coordinate."""
    focus = int(np.argmax(np.abs(query)))
    middle, spread = np.arccos(np.clip(unit[focus], -1, 1)), np.arccos(min(cosine, 1.0))
    low, high = np.cos(min(middle + spread, np.pi)), np.cos(max(middle - spread, 0.0))
    return np.flatnonzero((directions[:, focus] >= low - 1e-6) & (directions[:, focus] <= high + 1e-6))


class _Bucket:
    """A bucket's vectors, their lengths and directions, in numbers that hold every product with ``longest_query`` exactly."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest_query: float):
        self.ids, self.lengths = ids, np.linalg.norm(vectors.astype(np.float64), axis=1)
        self.directions = (vectors / np.maximum(self.lengths, 1e-300)[:, None]).astype(np.float32)
        largest = self.lengths.max(initial=0) * longest_query
        self.kind = next((kind for kind, limit in _EXACT.items() if largest < limit), object)
        self.vectors = vectors.astype(self.kind)


class _Best:
    """The best ``k`` partners so far of each query of a block, and the score that a better one needs."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, needed: np.ndarray, k: int):
        self.ids, self.queries, self.needed, self.k = ids, queries, needed.copy(), k
        self.lengths = np.linalg.norm(queries.astype(np.float64), axis=1)
        self.row, self.found, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def search(self, bucket: _Bucket) -> None:
        """Take in the vectors of one bucket."""
        top = bucket.lengths.max(initial=0)
        cosines = np.where(self.needed > 0, self.needed / np.maximum(self.lengths * top, 1e-300), -1.0)
        hits = [self._by_length(bucket, np.flatnonzero(cosines < COORDINATE_COSINE))]
        for i in np.flatnonzero((cosines >= COORDINATE_COSINE) & (cosines <= 1 + 1e-9)).tolist():
            kept = _candidates(self.queries[i], self.queries[i] / self.lengths[i], bucket.directions, cosines[i])
            scores = bucket.vectors[kept] @ self.queries[i].astype(bucket.kind)
            good = scores >= self.needed[i]
            hits.append((np.full(int(good.sum()), i), kept[good], scores[good]))
        row, at, score = (np.concatenate([h[c] for h in hits]).astype(np.int64) for c in range(3))
        other = bucket.ids[at] != self.ids[row]
        self._keep(row[other], bucket.ids[at[other]], score[other])

    def _by_length(self, bucket: _Bucket, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of ``rows``, the products with the vectors that are long enough to reach the needed score."""
        least = (self.needed[rows] / np.maximum(self.lengths[rows], 1e-300)).min(initial=np.inf)
        long = np.flatnonzero(bucket.lengths >= least * (1 - 1e-9)) if least > 0 else np.arange(len(bucket.ids))
        products = self.queries[rows].astype(bucket.kind) @ bucket.vectors[long].T
        needed = self.needed[rows]
        new = np.flatnonzero(needed == -np.inf)
        if len(new) and len(long) > self.k:
            others = np.where(bucket.ids[long] == self.ids[rows[new], None], -np.inf, products[new].astype(np.float64))
            needed[new] = np.partition(others, -self.k, axis=1)[:, -self.k]
        row, at = np.nonzero(products >= needed[:, None])
        return rows[row], long[at], products[row, at]

    def _keep(self, row: np.ndarray, found: np.ndarray, score: np.ndarray) -> None:
        if not len(row):
            return
        row, found, score = (np.concatenate(x) for x in ((self.row, row), (self.found, found), (self.score, score)))
        order = np.lexsort((found, -score, row))
        row, found, score = row[order], found[order], score[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        last = place == self.k - 1
        self.needed[row[last]] = np.maximum(self.needed[row[last]], score[last])
        self.row, self.found, self.score = (x[place < self.k] for x in (row, found, score))


def _compare(queries: pa.Table, buckets: pa.Table, k: int) -> pa.Table:
    """Each query's best ``k`` partners in ``buckets``, which are taken from the longest vectors down."""
    best = []
    for row in queries.to_pylist():
        ids, vectors = _matrix(row["query_ids"], row["queries"], row["query_width"])
        needed = np.full(len(ids), -np.inf) if row["needed"] is None else np.frombuffer(row["needed"], np.float64)
        best.append(_Best(ids, vectors, needed, k))
    longest = max((b.lengths.max(initial=0) for b in best), default=0)
    for row in buckets.sort_by([("longest", "descending"), ("block", "ascending")]).to_batches(max_chunksize=1):
        ids, vectors, width = (row.column(c)[0].as_py() for c in ("ids", "vectors", "width"))
        bucket = _Bucket(*_matrix(ids, vectors, width), longest)
        for block in best:
            block.search(bucket)
    columns = [np.concatenate(x or [np.zeros(0, np.int64)]) for x in ([b.ids[b.row] for b in best], [b.found for b in best], [b.score for b in best])]
    return pa.table([pa.array(x, pa.int64()) for x in columns], ["query_id", "id", "score"])


def _best_in_tiles(asked: DataFrame, buckets: DataFrame, k: int) -> DataFrame:
    """Every query's best ``k`` partners in each tile of buckets.

    A tile pairs up to ``TILE_QUERIES`` blocks of queries with up to ``TILE_BUCKETS``
    buckets, so its memory is bounded, and a row travels once per tile, not once per bucket.
    """
    blocks, parts = asked.count(), buckets.count()
    across, down = max(1, -(-blocks // TILE_QUERIES)), max(1, min(parts, TILES), -(-parts // TILE_BUCKETS))
    own = lambda n: F.pmod(F.xxhash64("block"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = asked.withColumn("i", F.pmod(F.xxhash64("query_block"), F.lit(across))).withColumn("j", every(down))
    right = buckets.withColumn("j", own(down)).withColumn("i", every(across))
    dealt = [side.repartition(across * down, "i", "j").groupBy("i", "j") for side in (left, right)]
    return dealt[0].cogroup(dealt[1]).applyInArrow(lambda queries, rows: _compare(queries, rows, k), "query_id long, id long, score long")


def top_products(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Columns ``query_id``, ``rank``, ``id`` and ``score``: each query's ``k`` largest inner products.

    Both tables hold ``id`` (long) and ``vector`` (array of integers, all of one size).
    Rows with the query's own id take no part; with equal scores the smaller id comes
    first; a query with fewer partners gets them all. Repeated rows of ``vectors`` each
    take a rank; repeated rows of ``queries`` count once. Rows with a null id, vector or
    component and vectors without components take no part, and an empty table gives no rows.
    """
    stage = Stage(spark, "top-products")
    whole = F.col("id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull())
    typed = lambda rows: rows.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<bigint>").alias("vector")).where(whole)
    buckets = stage.table(_blocks(typed(vectors), BUCKET), "buckets")
    asked = stage.table(_blocks(typed(queries).dropDuplicates(["id"]), QUERIES).select(F.col("block").alias("query_block"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), F.col("width").alias("query_width")), "queries")

    longest = buckets.where(F.col("size") > k).orderBy(F.col("longest").desc(), "block").limit(1)
    first = _best_in_tiles(asked.withColumn("needed", F.lit(None).cast("binary")), longest, k)
    reached = first.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("found")).where(F.col("found") == k).select("query_id", "least")
    asked = stage.table(_with_needed(asked, reached), "thresholds")

    found = _best_in_tiles(asked, buckets, k)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _with_needed(asked: DataFrame, reached: DataFrame) -> DataFrame:
    """Adds ``needed``: the score that each query of a block has already reached ``k`` times."""

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, ids in zip(batch.column("query_block"), batch.column("query_ids"), strict=True):
                ids = np.frombuffer(ids.as_buffer(), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), block.as_py())), pa.array(np.arange(len(ids))), pa.array(ids)], ["query_block", "place", "query_id"])

    placed = asked.select("query_block", "query_ids").mapInArrow(members, "query_block long, place long, query_id long")
    lists = placed.join(reached, "query_id", "left").groupBy("query_block").agg(F.sort_array(F.collect_list(F.struct("place", F.coalesce(F.col("least").cast("double"), F.lit(float("-inf"))).alias("least")))).alias("x"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            needed = [np.array(x, np.float64).tobytes() for x in batch.column("least").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("query_block"), pa.array(needed, pa.binary())], ["query_block", "needed"])

    return asked.join(lists.select("query_block", F.col("x.least").alias("least")).mapInArrow(pack, "query_block long, needed binary"), "query_block")
