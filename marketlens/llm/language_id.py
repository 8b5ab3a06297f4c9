"""Language identification by the nearest of several centroids per language.

A text is a normalised TF-IDF vector of hashed byte trigrams of its letters. Each
language has a few centroids, found by spherical k-means on a bounded sample, so
that registers of one language need not share a centre. The closest centroid by
cosine names the language; a text too far from all of them is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from marketlens.llm import arrays

UNKNOWN = "und"
#: Hashed trigram counts per text.
FEATURES = 4096
#: Distinct texts per language that a classifier is fitted on, and centroids per language.
SAMPLE, CENTROIDS = 400, 4
#: A text is rejected below this share of the similarity that nearly all of a centroid's sample reaches.
REJECT_SHARE = 0.5
#: Texts with fewer trigrams say too little to be rejected.
LEAST_TRIGRAMS = 200

_FOLD = arrays.ASCII_LOWER.copy()
_FOLD[[b for b in range(128) if not chr(b).isalpha()]] = 0x20


def trigram_counts(column: pa.Array) -> np.ndarray:
    """Hashed trigram counts (rows x ``FEATURES``); a trigram starts with a letter and stays in its text."""
    data, offsets = arrays.text_bytes(column)
    data = _FOLD[data].astype(np.uint32)
    code = data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:] if len(data) > 2 else np.zeros(0, np.uint32)
    place = (code * np.uint32(0x9E3779B1) >> np.uint32(20)).astype(np.int64)
    row = np.repeat(np.arange(len(column)), np.diff(offsets))[: len(code)]
    inside = (data[: len(code)] != 0x20) & (np.arange(len(code)) + 2 < offsets[row + 1])
    return np.bincount((row * FEATURES + place)[inside], minlength=len(column) * FEATURES).reshape(-1, FEATURES)


@dataclass
class LanguageModel:
    """Inverse document frequencies, centroids with their languages, and the least similarity each accepts."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    floors: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        weighed = np.log1p(counts).astype(np.float32) * self.idf
        return weighed / np.maximum(np.linalg.norm(weighed, axis=1, keepdims=True), 1e-9)


def _cluster(vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from far-apart starts: centroids and each vector's similarity to its own."""
    centroids = vectors[:1]
    while len(centroids) < min(k, len(vectors)):
        centroids = np.concatenate([centroids, vectors[[np.argmin((vectors @ centroids.T).max(axis=1))]]])
    for _ in range(12):
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        sums = np.stack([vectors[nearest == i].sum(axis=0) if (nearest == i).any() else centroids[i] for i in range(len(centroids))])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centroids, vectors @ centroids.T


def fit_languages(docs: DataFrame, text: str = "text", language: str = "lang", sample: int = SAMPLE, centroids: int = CENTROIDS) -> LanguageModel:
    """Learn from at most ``sample`` distinct texts of each language.

    Texts are drawn by their hash, so every part of ``docs`` has the same chance. Rows
    without a text or a language teach nothing; without any row the model knows no
    language and answers ``und``.
    """
    named = docs.select(F.col(language).cast("string").alias("language"), F.col(text).cast("string").alias("body")).where(F.col("language").isNotNull() & F.col("body").rlike(r"\p{L}"))
    drawn = named.withColumn("draw", F.xxhash64("body"))
    order = Window.partitionBy("language").orderBy("draw")
    chosen = drawn.select("language", "draw").distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= sample)
    texts = drawn.join(chosen.select("language", "draw"), ["language", "draw"]).dropDuplicates(["language", "draw"]).select("language", "body")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.chunks(batch, "body"):
                rows = [x.astype(np.int32).tobytes() for x in trigram_counts(part.column("body"))]
                yield pa.RecordBatch.from_arrays([part.column("language"), pa.array(rows, pa.binary())], ["language", "counts"])

    rows = texts.mapInArrow(count, "language string, counts binary").toPandas().sort_values(["language", "counts"])
    counts = np.stack([np.frombuffer(x, np.int32) for x in rows["counts"]]) if len(rows) else np.zeros((0, FEATURES), np.int32)
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    model = LanguageModel(idf, np.zeros((0, FEATURES), np.float32), [], np.zeros(0, np.float32))
    for name, own in rows.groupby("language", sort=True).indices.items():
        found, similar = _cluster(model.vectors(counts[own]), centroids)
        nearest = np.argmax(similar, axis=1)
        floors = [REJECT_SHARE * np.quantile(similar[nearest == i, i], 0.01) if (nearest == i).any() else 0 for i in range(len(found))]
        model.centroids = np.concatenate([model.centroids, found])
        model.languages += [name] * len(found)
        model.floors = np.concatenate([model.floors, floors]).astype(np.float32)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Per row: the columns ``keep``, ``lang_pred``, its cosine ``score`` and ``rejected``.

    ``lang_pred`` is the language of the closest centroid, also for texts that are
    ``rejected`` as too far from it. A null text, one without a letter, and any text
    under a model that knows no language is ``und`` with score 0 and is rejected.
    Repeated rows are judged one by one; other columns are ignored.
    """
    schema = T.StructType([*(T.StructField(c, docs.schema[c].dataType) for c in keep), T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("rejected", T.BooleanType())])
    arrow = to_arrow_schema(schema)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for part in arrays.chunks(batch, "body"):
                counts = trigram_counts(part.column("body"))
                similar = np.concatenate([model.vectors(counts) @ model.centroids.T, np.full((len(counts), 1), -1, np.float32)], axis=1)
                nearest = np.where(part.column("lettered").to_numpy(zero_copy_only=False), np.argmax(similar, axis=1), len(names) - 1)
                score = np.clip(similar[np.arange(len(counts)), nearest], 0, 1).astype(np.float64)
                far = (score < np.append(model.floors, 2)[nearest]) & ((counts.sum(axis=1) >= LEAST_TRIGRAMS) | (nearest == len(names) - 1))
                yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], pa.array(names[nearest], pa.string()), pa.array(score), pa.array(far)], schema=arrow)

    body = F.col(text).cast("string")
    lettered = F.coalesce(body.rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(*(F.col(c).alias(f"keep{i}") for i, c in enumerate(keep)), lettered.alias("lettered"), body.alias("body"))
    return rows.mapInArrow(identify, schema)
