"""Near-duplicate documents by fast similarity sketches over word shingles.

A document's set holds the hashes of all its runs of ``shingle`` words. Documents
with the same set form one class and are handled once. Classes are sketched
(``sketches``), banded, verified on their full sets and joined into components
(``near_links``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import arrays, sketches
from marketlens.llm.components import connected_components
from marketlens.llm.near_links import link_similar
from marketlens.llm.staging import Stage

#: 32 bands of 5 of the 160 coordinates find a pair of similarity 0.8 with probability 0.999997.
BANDS, WIDTH = 32, 5


def _document_sets(batch: pa.RecordBatch, text: str, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.text_bytes(batch.column(text))
    data = arrays.ASCII_LOWER[data]
    starts, ends, first = arrays.word_spans(data, offsets)
    return arrays.distinct_per_row(*arrays.word_shingles(arrays.hash_spans(data, starts, ends), first, shingle))


def sketch_documents(docs: DataFrame, id: str, text: str, shingle: int) -> DataFrame:
    """Per document: ``id``, ``n`` distinct shingles, a 128-bit digest of the set, and its band keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.chunks(batch, text):
                elements, rows = _document_sets(part, text, shingle)
                edges = np.searchsorted(rows, np.arange(part.num_rows + 1))
                digests = []
                for seed in (11, 12):
                    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(arrays.mix(elements, seed))])
                    digests.append((sums[edges[1:]] - sums[edges[:-1]]).astype(np.int64))
                keys = sketches.band_keys(sketches.fill_bins(elements, rows, part.num_rows, BANDS * WIDTH), BANDS, WIDTH)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * BANDS), pa.array(keys.reshape(-1)))
                yield pa.RecordBatch.from_arrays([part.column(id), pa.array(np.diff(edges)), *map(pa.array, digests), lists], ["id", "n", "digest", "digest2", "bands"])

    return docs.select(F.col(id).cast("long").alias(id), F.col(text).cast("string").alias(text)).mapInArrow(sketch, "id long, n long, digest long, digest2 long, bands array<long>")


def _fetch_sets(docs: DataFrame, id: str, text: str, shingle: int, ids: DataFrame) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.chunks(batch, text):
                elements, rows = _document_sets(part, text, shingle)
                edges = np.searchsorted(rows, np.arange(part.num_rows + 1))
                codes = sketches.short_codes(sketches.fill_bins(elements, rows, part.num_rows, BANDS * WIDTH))
                whole = [elements[i:j].astype(np.int64).tobytes() for i, j in zip(edges[:-1], edges[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(id), pa.array(np.diff(edges)), pa.array(whole, pa.binary()), pa.array([x.tobytes() for x in codes], pa.binary())], ["id", "n", "elements", "sketch"])

    wanted = docs.select(F.col(id).cast("long").alias(id), F.col(text).cast("string").alias(text)).join(ids.select(F.col("id").alias(id)), id, "left_semi")
    return wanted.mapInArrow(sets, "id long, n long, elements binary, sketch binary")


def near_duplicates(spark: SparkSession, docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 5, part: int = 4, whole: int = 5) -> DataFrame:
    """Per row of ``docs``: ``id``, ``n_shingles``, ``component_id`` and ``kept``.

    Words are separated by ASCII white space and compared with A-Z in lower case.
    Documents with ``whole * intersection >= part * union`` are linked, and
    ``component_id`` is the smallest id that links lead to. ``kept`` marks the
    document whose id that is, one per component.

    A null or wordless text has no shingles and no links. A text shorter than a
    shingle counts as one shingle. Rows that repeat an id are one node: they share
    a component and its ``kept``. A row whose id is null is alone, with a null
    component, and is kept. Other columns are ignored.
    """
    stage = Stage(spark, "near-duplicates")
    rows = stage.table(sketch_documents(docs, id, text, shingle), "sketches")
    digest = ["n", "digest", "digest2"]
    filled = rows.where((F.col("n") > 0) & F.col("id").isNotNull())
    classes = stage.table(filled.groupBy(*digest).agg(F.min("id").alias("first"), F.first("bands").alias("bands")), "classes")
    bands = classes.select(F.explode("bands").alias("key"), F.col("first").alias("id"))
    linked = link_similar(bands, lambda ids: _fetch_sets(docs, id, text, shingle, ids), stage, WIDTH, part, whole)

    several = filled.groupBy("id").agg(F.min("digest").alias("low"), F.max("digest").alias("high")).where(F.col("low") < F.col("high"))
    bridges = stage.table(filled.join(several, "id").join(classes, digest).select(F.col("id").alias("a"), F.col("first").alias("b")), "repeated-ids")
    if not bridges.isEmpty():
        linked = connected_components(bridges.unionByName(linked.select(F.col("id").alias("a"), F.col("component").alias("b"))), stage)

    roots = classes.select(*digest, "first").join(linked.withColumnRenamed("id", "first"), "first", "left")
    roots = roots.select(*digest, F.coalesce("component", "first").alias("component"))
    component = F.when(F.col("n") > 0, F.coalesce("component", "id")).otherwise(F.col("id"))
    labelled = rows.join(roots, digest, "left").select("id", "n", component.alias("component"))
    kept = F.coalesce(F.col("id") == F.col("component"), F.lit(True))
    return labelled.select(F.col("id").alias(id), F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.col("component")).alias("component_id"), kept.alias("kept"))
