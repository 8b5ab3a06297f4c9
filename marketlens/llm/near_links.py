"""Links between similar sets: banding, exact verification, components.

Sets whose sketches agree in a whole band share that band's key. A key's sets
are first compared with one centre only, the set that shares the most with all
others, which links a group of near copies with as many comparisons as it has
members. What that leaves apart meets in cells of bounded size. There the sketches
tell which sets of different components may be similar; those are compared in full,
and a link is written only if it joins two components. So a group yields fewer links
than it has members, no pairs are written out, and no link is given up to a cap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.arrays import distinct
from marketlens.llm.components import connected_components
from marketlens.llm.sketches import BAND_BITS
from marketlens.llm.staging import Stage

#: Members of a key compared in one task; larger keys are split into cells of two such blocks.
CELL_ROWS = 2048
#: How far, in standard deviations, an estimate may lie below the threshold.
SLACK = 4.5


def shared_keys(bands: DataFrame) -> DataFrame:
    """Rows of ``bands`` (``key``, ``id``) whose key belongs to two ids or more, with the key's row count."""
    of_key = Window.partitionBy("key")
    counted = bands.select("key", "id", F.min("id").over(of_key).alias("low"), F.max("id").over(of_key).alias("high"), F.count("*").over(of_key).alias("members"))
    return counted.where(F.col("low") < F.col("high")).select("key", "id", "members")


def _centre_pairs(shared: DataFrame) -> DataFrame:
    weight = shared.groupBy("id").agg(F.sum("members").alias("weight"))
    weighed = shared.join(weight, "id")
    centres = weighed.groupBy("key").agg(F.max(F.struct("weight", "id"))["id"].alias("centre"))
    pairs = shared.join(centres, "key").where(F.col("id") != F.col("centre"))
    return pairs.select(F.greatest("id", "centre").alias("a"), F.least("id", "centre").alias("b")).distinct()


def _verify(pairs: DataFrame, sets: DataFrame, part: int, whole: int, members: Callable[[pa.Array], list[np.ndarray]]) -> DataFrame:
    """The pairs with ``whole * intersection >= part * union``, counted on the full sets."""
    small = F.least("n_a", "n_b") * whole >= F.greatest("n_a", "n_b") * part
    left = sets.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("elements").alias("set_a"))
    right = sets.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("elements").alias("set_b"))
    sized = pairs.join(left.select("a", "n_a"), "a").join(right.select("b", "n_b"), "b").where(small).select("a", "b")
    full = sized.join(left, "a").join(right, "b").select("a", "b", "set_a", "set_b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [_similar(x, y, part, whole) for x, y in zip(members(batch.column("set_a")), members(batch.column("set_b")), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return full.mapInArrow(compare, "a long, b long")


def _cells(shared: DataFrame, components: DataFrame) -> DataFrame:
    """The members of every key that still spans several components, dealt to cells (``key``, ``i``, ``j``)."""
    of_key = Window.partitionBy("key")
    root = F.coalesce("component", "id")
    split = shared.join(components, "id", "left").select("key", "id", "members", root.alias("root"))
    split = split.select("*", F.min("root").over(of_key).alias("low"), F.max("root").over(of_key).alias("high")).where(F.col("low") < F.col("high"))
    blocks = F.ceil(F.col("members") / CELL_ROWS).cast("int")
    mine = F.pmod(F.xxhash64("id"), blocks).cast("int")
    cells = split.select("key", "id", "root", mine.alias("block"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    return cells.select("key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "id", "root")


def _similar_rows(table: pa.Table, width: int, part: int, whole: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of rows of one cell, of different components, whose sketches look similar; and how similar.

    A pair meets in every cell whose band it shares; it counts in the first one only.
    """
    key, i, j, block, _, roots, sizes = (table.column(c).to_numpy() for c in range(7))
    codes = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint16).reshape(len(key), -1)
    least = part / whole
    lowest = least - SLACK * np.sqrt(least * (1 - least) / codes.shape[1])
    first, step, found = np.arange(len(key)), 0, []
    while True:
        step += 1
        first = first[first + step < len(key)]
        second = first + step
        same = (key[first] == key[second]) & (i[first] == i[second]) & (j[first] == j[second])
        first, second = first[same], second[same]
        if len(first) == 0:
            break
        sized = np.minimum(sizes[first], sizes[second]) * whole >= np.maximum(sizes[first], sizes[second]) * part
        open_pairs = sized & (roots[first] != roots[second]) & ((i[first] == j[first]) | (block[first] != block[second]))
        x, y = first[open_pairs], second[open_pairs]
        equal = codes[x] == codes[y]
        near = equal.mean(axis=1)
        here = (near >= lowest) & (equal.reshape(len(x), codes.shape[1] // width, width).all(axis=2).argmax(axis=1) == key[x] & (1 << BAND_BITS) - 1)
        found.append((x[here], y[here], near[here]))
    x, y, near = (np.concatenate(c) for c in zip(*found, strict=True)) if found else [np.zeros(0, np.int64)] * 3
    return x, y, near


def _joining_pairs(x: np.ndarray, y: np.ndarray, near: np.ndarray, roots: np.ndarray, sets: list[np.ndarray], part: int, whole: int) -> Iterator[tuple[int, int]]:
    """Of the given pairs of rows, enough similar ones to join all components that similar pairs connect."""
    label = np.unique(roots, return_inverse=True)[1]
    order = np.argsort(-near, kind="stable")
    x, y, turn = x[order], y[order], 64
    while len(x):
        for a, b in zip(x[:turn].tolist(), y[:turn].tolist(), strict=True):
            if label[a] != label[b] and _similar(sets[a], sets[b], part, whole):
                label[label == label[b]] = label[a]
                yield a, b
        x, y, turn = x[turn:], y[turn:], 2 * turn
        apart = label[x] != label[y]
        x, y = x[apart], y[apart]


def _similar(x: np.ndarray, y: np.ndarray, part: int, whole: int) -> bool:
    common = len(x) + len(y) - len(distinct(np.concatenate([x, y])))
    return whole * common >= part * (len(x) + len(y) - common)


def _rest_links(shared: DataFrame, components: DataFrame, sets: DataFrame, width: int, part: int, whole: int, members: Callable[[pa.Array], list[np.ndarray]], stage: Stage) -> DataFrame:
    """Similar pairs that join components which the centres left apart."""
    cell = ["key", "i", "j"]
    placed = ["block", "id", "root", "n"]
    dealt = lambda rows, *more: rows.repartition(*cell).sortWithinPartitions(*cell).select(*cell, *placed, "sketch", *more)
    kinds = "key long, i int, j int, block int, id long, root long"

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_cells(batches):
            x, y, _ = _similar_rows(table, width, part, whole)
            yield from table.select([*cell, *placed[:-1]]).take(pa.array(np.union1d(x, y).astype(np.int64))).to_batches()

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_cells(batches):
            ids, roots = table.column("id").to_numpy(), table.column("root").to_numpy()
            elements = pa.concat_arrays(table.column("elements").chunks)
            found = np.array(list(_joining_pairs(*_similar_rows(table, width, part, whole), roots, members(elements), part, whole)), np.int64).reshape(-1, 2)
            a, b = ids[found[:, 0]], ids[found[:, 1]]
            yield pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], ["a", "b"])

    sketched = _cells(shared, components).join(sets.select("id", "n", "sketch"), "id")
    # Only members with a likely partner are sent on with their full sets.
    likely = stage.table(dealt(sketched).mapInArrow(candidates, kinds), "likely-members")
    return dealt(likely.join(sets, "id"), "elements").mapInArrow(links, "a long, b long").distinct()


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of sorted ``batches``, cut only between cells (equal first three columns)."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        last = np.ones(table.num_rows, bool)
        for c in range(3):
            values = table.column(c).to_numpy()
            last &= values == values[-1]
        cut = table.num_rows - int(last.sum())
        if cut:
            yield table.slice(0, cut)
        held = table.slice(cut)
    if held is not None and held.num_rows:
        yield held


def stored_sets(column: pa.Array) -> list[np.ndarray]:
    """Sets that are stored as sorted distinct 64-bit integers."""
    return [np.frombuffer(x.as_buffer(), np.int64) for x in column]


def link_similar(
    bands: DataFrame, fetch_sets: Callable[[DataFrame], DataFrame], stage: Stage, width: int, part: int = 4, whole: int = 5, members: Callable[[pa.Array], list[np.ndarray]] = stored_sets
) -> DataFrame:
    """Components of the ids whose sets have a Jaccard similarity of ``part / whole`` or more.

    ``bands`` has ``key`` (see ``sketches.band_keys``) and ``id``, a band being ``width``
    coordinates of the sketch; ``fetch_sets`` takes a table of ids and
    returns ``id``, ``n`` (the size of its set), ``elements`` (bytes from which
    ``members`` makes the sets' distinct integers) and ``sketch`` (16-bit codes as bytes). Returns ``id`` and ``component`` for
    linked ids only; no input rows give no output rows.
    """
    shared = stage.table(shared_keys(bands), "shared-keys")
    sets = stage.table(fetch_sets(shared.select("id").distinct()), "sets")
    links = stage.table(_verify(_centre_pairs(shared), sets, part, whole, members), "centre-links")
    first = connected_components(links, stage)
    more = stage.table(_rest_links(shared, first, sets, width, part, whole, members, stage), "further-links")
    if more.isEmpty():
        return first
    stars = first.select(F.col("id").alias("a"), F.col("component").alias("b"))
    return connected_components(stars.unionByName(more), stage)
