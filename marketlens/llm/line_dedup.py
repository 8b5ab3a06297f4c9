"""Removal of lines that nearly repeat a line found elsewhere.

Lines are sets of character shingles. Short lines need short shingles, so that one
changed character leaves most of them alone; long lines need long ones, since long
texts of one language share most short runs. Lines of middle length are compared
with both. Equal lines are one class; classes are sketched, share a band's key with high probability when they are similar, are
compared on their full sets and joined into components by distributed union-find.
Of every component the first line in the order of documents stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import arrays, sketches
from marketlens.llm.components import connected_components
from marketlens.llm.near_links import link_similar
from marketlens.llm.staging import Stage
from marketlens.llm.word_ids import ragged

#: Characters of a shingle in short lines and in long ones; a line below that is one shingle.
SHORT_SHINGLE, LONG_SHINGLE = 4, 8
#: Characters from which a line is compared as a long one, and from which it is no longer compared as a short one.
LONG_FROM, SHORT_BELOW = 192, 256
#: 28 bands of 6 of the 168 coordinates find a pair of similarity 0.8 with probability 0.9998.
BANDS, WIDTH = 28, 6
#: Band keys that a bucket holds on average, that a task deals out at once, and that travel in one row at most.
BUCKET_KEYS, DEALT_KEYS, PACK = 1 << 19, 1 << 20, 256
#: Matches texts with a word.
WORD = r"[^\x20\x09-\x0D]"
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def character_shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` (a power of two) characters in a row of each text, repeats included, and their rows."""
    column = pc.utf8_rpad(column, size, "\0")
    data, _ = arrays.text_bytes(column)
    codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = pc.utf8_length(column).to_numpy().astype(np.int64)
    for turn in range(size.bit_length() - 1):
        later = codes[1 << turn :]
        codes = codes[: -(1 << turn)] * _FACTORS[turn]
        codes += later
    counts = sizes - size + 1
    return arrays.mix(codes[ragged(np.cumsum(sizes) - sizes, counts)]), np.repeat(np.arange(len(sizes)), counts)


def word_lines(docs: DataFrame, id: str, text: str) -> DataFrame:
    """``doc``, ``line_no`` (from 0), ``body`` (trimmed, A-Z in lower case) and its hash ``line``, of all lines with a word."""
    lines = docs.select(F.col(id).cast("long").alias("doc"), F.posexplode(F.split(F.lower(F.col(text).cast("string")), "\n")).alias("line_no", "body"))
    lines = lines.select("doc", "line_no", F.trim("body").alias("body")).where(F.col("body").rlike(WORD))
    return lines.select("doc", "line_no", F.xxhash64("body").alias("line"), "body")


def _nodes(classes: DataFrame) -> DataFrame:
    """Each class of lines as one node per shingle length it is compared with: ``line``, ``id``, ``shingle`` and ``body``.

    Ids come from the classes' numbers: they have few digits that differ, so the many rows
    that hold one, such as those of the bands, take less room on disk than with hashes.
    """
    short = F.when(F.length("body") < SHORT_BELOW, F.struct((F.col("number") * 2).alias("id"), F.lit(SHORT_SHINGLE).alias("shingle")))
    long = F.when(F.length("body") >= LONG_FROM, F.struct((F.col("number") * 2 + 1).alias("id"), F.lit(LONG_SHINGLE).alias("shingle")))
    return classes.select("line", "body", F.explode(F.array_compact(F.array(short, long))).alias("node")).select("line", "node.id", "node.shingle", "body")


def _by_shingle(batch: pa.RecordBatch, **limits: int) -> Iterator[tuple[int, pa.RecordBatch]]:
    for part in arrays.chunks(batch, "body", **limits):
        for size in (SHORT_SHINGLE, LONG_SHINGLE):
            own = part.filter(pc.equal(part.column("shingle"), size))
            if own.num_rows:
                yield size, own


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)


def _dealt(keys: np.ndarray, ids: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Pairs of a key and an id in packs of up to ``PACK`` that belong to one bucket."""
    bucket = _bucket(keys, buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket, kind="stable")
    bucket, pairs = bucket[order], np.column_stack([keys.view(np.int64), ids])[order]
    starts = np.union1d(np.arange(0, len(keys), PACK), np.flatnonzero(bucket[1:] != bucket[:-1]) + 1)
    ends = np.append(starts, len(keys)).astype(np.int32) * np.int32(pairs.itemsize * 2)
    packs = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(pairs)])
    return pa.RecordBatch.from_arrays([pa.array(bucket[starts].astype(np.int64)), packs], ["bucket", "pairs"])


def _band_keys(nodes: DataFrame, buckets: int) -> DataFrame:
    """``key`` and ``id`` of every band whose key several nodes have.

    Nearly all keys have one node only. So keys travel in packs, those of one of the
    ``buckets`` together, and only the ones that meet another become rows.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, held = [], [], 0
        for batch in batches:
            for size, part in _by_shingle(batch, rows=2048, size=1 << 17):
                shingles, rows = character_shingles(part.column("body"), size)
                # The 56 bits that the lines' stored sketches rest on too.
                bins = sketches.fill_bins(shingles >> np.uint64(8), rows, part.num_rows, BANDS * WIDTH)
                keys.append(sketches.band_keys(bins, BANDS, WIDTH).reshape(-1).view(np.uint64))
                ids.append(np.repeat(part.column("id").to_numpy(), BANDS))
                held += len(keys[-1])
                if held >= DEALT_KEYS:
                    yield _dealt(np.concatenate(keys), np.concatenate(ids), buckets)
                    keys, ids, held = [], [], 0
        if held:
            yield _dealt(np.concatenate(keys), np.concatenate(ids), buckets)

    packs = nodes.select("id", "shingle", "body").mapInArrow(sketch, "bucket long, pairs binary")
    return packs.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(lambda batches: _meeting_keys(batches, buckets), "key long, id long")


def _meeting_keys(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """The pairs whose key another pair has too, from packs in the order of their buckets."""
    keys, ids, given = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, bool)
    for batch in batches:
        pairs = arrays.text_bytes(batch.column("pairs"))[0].view(np.int64).reshape(-1, 2)
        keys, ids = np.concatenate([keys, pairs[:, 0].view(np.uint64)]), np.concatenate([ids, pairs[:, 1]])
        given = np.append(given, np.zeros(len(pairs), bool))
        order = np.argsort(keys)
        keys, ids, given = keys[order], ids[order], given[order]
        first = np.ones(len(keys), bool)
        first[1:] = keys[1:] != keys[:-1]
        several = ~first
        several[:-1] |= ~first[1:]
        new = several & ~given
        yield pa.RecordBatch.from_arrays([pa.array(keys[new].view(np.int64)), pa.array(ids[new])], ["key", "id"])
        # One pair of each key waits for the rest of the last bucket.
        own = _bucket(keys, buckets)
        stay = first & (own == own.max(initial=0))
        keys, ids, given = keys[stay], ids[stay], (given | several)[stay]


def _fetch_lines(nodes: DataFrame, ids: DataFrame) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, part in _by_shingle(batch):
                elements, rows = arrays.distinct_per_row(*character_shingles(part.column("body"), size))
                codes = sketches.short_codes(sketches.fill_bins(elements, rows, part.num_rows, BANDS * WIDTH))
                marked = pc.binary_join_element_wise(chr(size), part.column("body"), "").cast(pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(np.bincount(rows, minlength=part.num_rows)), marked, pa.array([x.tobytes() for x in codes], pa.binary())], ["id", "n", "elements", "sketch"])

    return nodes.select("id", "shingle", "body").join(ids, "id", "left_semi").mapInArrow(sets, "id long, n long, elements binary, sketch binary")


def _sets_of(column: pa.Array) -> list[np.ndarray]:
    """The sets of lines that stand behind a character with the length of their shingles."""
    marked = column.cast(pa.string())
    marks, bodies, sets = pc.utf8_slice_codeunits(marked, 0, 1), pc.utf8_slice_codeunits(marked, 1), [np.zeros(0, np.uint64)] * len(column)
    for size in (SHORT_SHINGLE, LONG_SHINGLE):
        places = np.flatnonzero(pc.equal(marks, chr(size)).to_numpy(zero_copy_only=False))
        if len(places):
            shingles, rows = character_shingles(bodies.take(pa.array(places)), size)
            for place, own in zip(places, np.split(shingles, np.searchsorted(rows, np.arange(1, len(places)))), strict=True):
                sets[place] = arrays.distinct(own)
    return sets


def _linked_lines(nodes: DataFrame, linked: DataFrame, stage: Stage) -> DataFrame:
    """``line`` and ``component`` of linked lines; a line that is linked by both of its nodes joins their components."""
    # A component's smallest id has no row of its own in ``linked``.
    linked = linked.unionByName(linked.select(F.col("component").alias("id"), "component")).distinct()
    ends = nodes.select("line", "id").join(linked, "id").groupBy("line").agg(F.min("component").alias("component"), F.max("component").alias("other"))
    ends = stage.table(ends, "linked-lines")
    bridges = ends.where("component < other").select(F.col("component").alias("a"), F.col("other").alias("b"))
    if bridges.isEmpty():
        return ends.select("line", "component")
    joined = connected_components(bridges, stage).select(F.col("id").alias("component"), F.col("component").alias("root"))
    return ends.join(joined, "component", "left").select("line", F.coalesce("root", "component").alias("component"))


def removed_lines(spark: SparkSession, docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The lines of ``docs`` that nearly repeat a kept one: ``id``, ``line_no`` (from 0), ``kept_id`` and ``kept_line_no``.

    Lines are compared without outer blanks and in lower case; two with four fifths of
    their runs of 4 characters in common (8 in long lines) are linked, and the linked lines' first one, by id
    and line number, is kept. Equal lines are linked whatever their length, and lines
    without a word always stay.

    A null text has no lines. Rows without an id come after all others. A row that
    repeats an id repeats its verdicts. Other columns are ignored.
    """
    stage = Stage(spark, "line-dedup")
    lines = word_lines(docs, id, text)
    found = stage.table(lines.drop("body"), "lines")
    place = F.struct(F.col("doc").isNull().alias("nameless"), "doc", "line_no")
    classes = lines.groupBy("line").agg(F.min(place).alias("first"), F.count("*").alias("places"), F.first("body").alias("body"))
    classes = stage.table(classes.withColumn("number", F.monotonically_increasing_id()), "classes")
    nodes = _nodes(classes)
    bands = _band_keys(nodes, 1 + classes.count() * BANDS // BUCKET_KEYS)
    linked = _linked_lines(nodes, link_similar(bands, lambda ids: _fetch_lines(nodes, ids), stage, WIDTH, members=_sets_of), stage)

    similar = classes.join(linked, "line", "left").where(F.col("component").isNotNull() | (F.col("places") > 1))
    similar = similar.select("line", F.coalesce("component", F.col("number") * 2).alias("component"), "first")
    kept = similar.groupBy("component").agg(F.min("first").alias("kept"))
    repeated = similar.join(kept, "component").select("line", "kept")
    gone = found.select("doc", "line_no", "line").join(repeated, "line").where(~place.eqNullSafe(F.col("kept")))
    return gone.select(F.col("doc").alias(id), F.col("line_no").cast("long").alias("line_no"), F.col("kept.doc").alias("kept_id"), F.col("kept.line_no").cast("long").alias("kept_line_no"))


def drop_lines(docs: DataFrame, removed: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``text`` free of its removed lines, and without the documents that lose all their words."""
    gone = removed.groupBy(F.col(id).alias("_line_doc")).agg(F.collect_set("line_no").alias("_gone"))
    joined = docs.join(gone, docs[id].cast("long").eqNullSafe(gone["_line_doc"]), "left")
    left = F.array_join(F.filter(F.split(F.col(text), "\n"), lambda _, i: ~F.array_contains("_gone", i.cast("long"))), "\n")
    emptied = F.col("_gone").isNotNull() & ~left.rlike(WORD)
    return joined.where(~emptied).select(*(F.when(F.col("_gone").isNull(), docs[c]).otherwise(left).alias(c) if c == text else docs[c] for c in docs.columns))
