"""Aligns the tokens of two tokenizers over the same texts.

Both token sequences spell the same bytes. They are merged in lockstep: one state
vector holds, for every text of a batch, the current token of A and of B and where
their group began. A step moves all texts on at once, each past the token that ends
first, or past both where the ends meet. A moved-past token is linked with the other
side's tokens that its group already holds; a common end cuts the group. Finished
texts leave the vector.

How often two ids are linked across the corpus tells regular pairs from chance ones;
``rate_links`` counts documents per pair and brings the counts back to every text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from marketlens.llm import arrays
from marketlens.llm.packing import WIDE_BLANKS
from marketlens.llm.piece_encoding import PieceEncoder
from marketlens.llm.staging import Stage
from marketlens.llm.word_ids import WordIds, ragged, word_pieces

#: A long text takes part as several, begun at common ends at least this many tokens apart.
STRETCH = 96
#: A pair is frequent if it makes up at least one in so many of all pairs that rows hold.
FREQUENT = 50_000


def merge_tokens(a_ends: np.ndarray, b_ends: np.ndarray, a_first: np.ndarray, b_first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links and cuts of many pairs of token sequences that end at the same places.

    ``a_ends`` and ``b_ends`` hold the end of every token, ascending over all
    sequences; ``a_first`` and ``b_first`` where each sequence begins in them, and the
    end. Returns the tokens of every link, one of A and one of B, and for every group
    the number of A's and of B's tokens up to its end. All pairs of tokens in a group
    are linked.
    """
    links, cuts = [], []
    state = np.stack([a_first[:-1], b_first[:-1], a_first[:-1], b_first[:-1], a_first[1:]])
    state = state[:, state[0] < state[4]]
    while state.shape[1]:
        a, b, a_group, b_group, end = state
        gap = a_ends[a] - b_ends[b]
        past_a, past_b = gap <= 0, gap >= 0
        both = gap == 0
        # A's token meets B's of the group, the current one too if it ends here; B's meets A's earlier ones.
        reach = np.where(past_a, b - b_group + both, 0)
        links.append((np.repeat(a, reach), ragged(b_group, reach)))
        reach = np.where(past_b, a - a_group, 0)
        links.append((ragged(a_group, reach), np.repeat(b, reach)))
        a += past_a
        b += past_b
        cuts.append((a[both], b[both]))
        a_group[both], b_group[both] = a[both], b[both]
        left = a < end
        if not left.all():
            state = state[:, left]
    joined = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in (*zip(*links, strict=True), *zip(*cuts, strict=True))] or [np.zeros(0, np.int64)] * 4
    return joined[0], joined[1], np.sort(joined[2]), np.sort(joined[3])


class _Vocabulary:
    """Bytes of every token, and the decimal digits of every id with each separator."""

    def __init__(self, tokens: Sequence[bytes]):
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.first = np.cumsum(self.sizes) - self.sizes
        self.pool = np.frombuffer(b"".join(tokens), np.uint8)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        return self.pool[ragged(self.first[ids], self.sizes[ids])]


#: Between ids of one side, between the sides, between groups.
SEPARATORS = b",|;"


class TokenAligner:
    """Encodes texts by a byte-level BPE (A) and a SentencePiece model (B), and aligns the tokens."""

    def __init__(self, a_model: str, b_model: bytes):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(a_model)
        tokenizer.encode_special_tokens = True
        self.a_words = WordIds(lambda words: [x.ids for x in tokenizer.encode_batch_fast(words, add_special_tokens=False)])
        self.b_pieces = PieceEncoder(b_model)
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
        names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
        self.a = _Vocabulary([bytes(byte_of.get(c, 0) for c in name) for name in names])
        processor = self.b_pieces.processor
        texts = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
        self.b = _Vocabulary([bytes([int(t[3:5], 16)]) if processor.is_byte(i) else t.replace("▁", " ").encode() for i, t in enumerate(texts)])
        digits = [str(i).encode() + SEPARATORS[k : k + 1] for i in range(max(len(names), len(texts))) for k in range(3)]
        self.digits = _Vocabulary(digits)

    def align(self, column: pa.Array) -> dict[str, pa.Array]:
        led = pc.if_else(pc.greater(pc.binary_length(column), 0), pc.binary_join_element_wise(" ", column, ""), "")
        data, offsets = arrays.text_bytes(led)
        starts, ends, first = word_pieces(data, offsets, arrays.WHITE, WIDE_BLANKS)
        a_ids, counts = self.a_words(data, starts, ends)
        a_at = np.concatenate([[0], np.cumsum(counts)])[first]
        b_ids, _, _, b_at = self.b_pieces.encode(column)
        texts = (a_ids, a_at, self.a), (b_ids, b_at, self.b)
        same = np.logical_and(*(self._spells(data, offsets, *side) for side in texts))
        (a_ids, a_first), (b_ids, b_first) = (_only(ids, at, same) for ids, at, _ in texts)
        # Ends count bytes over all kept texts; those agree, so both sides share one scale.
        a_ends, b_ends = np.cumsum(self.a.sizes[a_ids]), np.cumsum(self.b.sizes[b_ids])
        a_link, b_link, a_cuts, b_cuts = merge_tokens(a_ends, b_ends, *_stretches(a_ends, b_ends, a_first, b_first))
        pairs, times, held = _pairs(a_link, a_ids[a_link], b_ids[b_link], a_first)
        edges = np.searchsorted(a_cuts, a_first, side="right")
        return {
            "n_a": pa.array(np.diff(a_first)),
            "n_b": pa.array(np.diff(b_first)),
            "n_groups": pa.array(np.diff(edges)),
            "groups": self._groups(a_ids, b_ids, a_cuts, b_cuts, a_first, b_first),
            "pairs": pa.ListArray.from_arrays(pa.array(held, pa.int32()), pa.array(pairs)),
            "times": pa.ListArray.from_arrays(pa.array(held, pa.int32()), pa.array(times, pa.int32())),
        }

    @staticmethod
    def _spells(data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, at: np.ndarray, side: _Vocabulary) -> np.ndarray:
        """Whether each text's tokens spell exactly its bytes."""
        upto = np.concatenate([[0], np.cumsum(side.sizes[ids])])[at]
        same = np.diff(upto) == np.diff(offsets)
        spelt = side.spell(ids)
        if same.all():
            wrong = np.flatnonzero(spelt != data)
            same[np.searchsorted(offsets, wrong, side="right") - 1] = False
        else:
            for i in np.flatnonzero(same):
                same[i] = np.array_equal(spelt[upto[i] : upto[i + 1]], data[offsets[i] : offsets[i + 1]])
        return same

    def _groups(self, a_ids: np.ndarray, b_ids: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray, a_first: np.ndarray, b_first: np.ndarray) -> pa.Array:
        """Each text's groups written out: ids of A, a bar, ids of B, then a semicolon before the next group."""
        a_sizes, b_sizes = np.diff(a_cuts, prepend=0), np.diff(b_cuts, prepend=0)
        words = np.zeros(len(a_ids) + len(b_ids), np.int64)
        words[np.arange(len(a_ids)) + np.repeat(b_cuts - b_sizes, a_sizes)] = 3 * a_ids.astype(np.int64)
        words[np.arange(len(b_ids)) + np.repeat(a_cuts, b_sizes)] = 3 * b_ids.astype(np.int64)
        words[a_cuts + b_cuts - b_sizes - 1] += 1
        words[a_cuts + b_cuts - 1] += 2
        upto = np.concatenate([[0], np.cumsum(self.digits.sizes[words])])[a_first + b_first]
        whole = pa.LargeStringArray.from_buffers(len(upto) - 1, pa.py_buffer(upto.astype(np.int64)), pa.py_buffer(self.digits.spell(words).tobytes()))
        return pc.utf8_rtrim(whole, ";").cast(pa.string())


def _only(ids: np.ndarray, at: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the ``kept`` texts, and where each text's ids begin; the others have none."""
    counts = np.diff(at)
    return ids[np.repeat(kept, counts)], np.concatenate([[0], np.cumsum(counts * kept)])


def _stretches(a_ends: np.ndarray, b_ends: np.ndarray, a_first: np.ndarray, b_first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where texts begin, and the common ends inside long ones at which they can be cut apart."""
    edges = [np.stack([a_first, b_first])]
    open_at = np.arange(STRETCH, len(a_ends), STRETCH)
    # Most places are common ends; the others look at the next few tokens.
    for step in range(8):
        at = np.searchsorted(b_ends, a_ends[open_at - 1])
        common = b_ends[at] == a_ends[open_at - 1]
        edges.append(np.stack([open_at[common], at[common] + 1]))
        open_at = open_at[~common] + 1
        open_at = open_at[open_at < len(a_ends)]
    a, at = np.unique(np.concatenate([e[0] for e in edges]), return_index=True)
    return a, np.concatenate([e[1] for e in edges])[at]


def _pairs(a_link: np.ndarray, a: np.ndarray, b: np.ndarray, a_first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct linked id pairs (A's id in the upper 32 bits), their numbers of links, and where each text's begin."""
    row = np.searchsorted(a_first, a_link, side="right") - 1
    # Row and both ids fit one number, as a batch has few rows and ids stay below a million.
    links = np.sort((row << 40) | (a.astype(np.int64) << 20) | b)
    new = np.ones(len(links), bool)
    new[1:] = links[1:] != links[:-1]
    at = np.flatnonzero(new)
    found = links[at]
    pair = (found >> 20 & 0xFFFFF) << 32 | found & 0xFFFFF
    return pair, np.diff(np.append(at, len(links))), np.searchsorted(found >> 40, np.arange(len(a_first)))


@lru_cache(1)
def _aligner(a_model: str, b_model: bytes) -> TokenAligner:
    return TokenAligner(a_model, b_model)


def align_tokens(docs: DataFrame, a_tokenizer: str, b_tokenizer: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``id``, the tokens ``n_a`` and ``n_b``, the groups between common ends, and the linked id pairs.

    ``a_tokenizer`` is the path of a byte-level BPE in the ``tokenizers`` JSON format, which
    reads the text behind a blank, as the SentencePiece model at ``b_tokenizer`` does by
    itself. ``groups`` lists the ids as ``a1,a2|b1;a3|b2,b3``. ``pairs`` holds each distinct
    pair of ids linked in the text (A's in the upper 32 bits) and ``times`` its links.

    Null and empty texts have no tokens, and neither have texts that either tokenizer does
    not spell byte for byte. Repeated rows and null ids are aligned like all others; other
    columns are ignored.
    """
    with open(a_tokenizer, encoding="utf-8") as file:
        a_model = file.read()
    with open(b_tokenizer, "rb") as file:
        b_model = file.read()
    counts = [T.StructField(c, T.LongType()) for c in ("n_a", "n_b", "n_groups")]
    lists = [T.StructField("pairs", T.ArrayType(T.LongType())), T.StructField("times", T.ArrayType(T.IntegerType()))]
    schema = T.StructType([T.StructField(id, docs.schema[id].dataType), *counts, T.StructField("groups", T.StringType()), *lists])
    arrow = to_arrow_schema(schema)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(a_model, b_model)
        for batch in batches:
            for part in arrays.chunks(batch, "body", rows=2048, size=1 << 19):
                yield pa.RecordBatch.from_arrays([part.column("name"), *aligner.align(part.column("body")).values()], schema=arrow)

    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    return docs.select(F.col(id).alias("name"), body.alias("body")).mapInArrow(align, schema)


def rate_links(spark: SparkSession, aligned: DataFrame) -> DataFrame:
    """``aligned`` rows with their links judged by the corpus, in place of ``pairs`` and ``times``.

    A pair's count is the number of rows that hold it. ``n_links`` counts a row's links,
    ``count_sum`` adds up their pairs' counts, and ``n_best`` counts the links whose pair
    no other pair of the same A id exceeds. Rows without pairs get zeros.

    Pairs are counted before they are shuffled. The counts of frequent pairs, of which
    there can be no more than ``FREQUENT``, go to every task; only links of rarer pairs
    are joined by pair, so no pair fills a task.
    """
    stage = Stage(spark, "token-links")
    rows = stage.table(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    linked = rows.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("_link")).select("_row", F.col("_link.pairs").alias("pair"), F.col("_link.times").alias("times"))
    counted = stage.table(linked.groupBy("pair").agg(F.count("*").alias("count")), "counts")
    highest = counted.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("count").alias("highest"))
    judged = counted.join(highest, F.shiftright("pair", 32) == F.col("a")).select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    judged = stage.table(judged, "judged")
    sums = [
        F.sum("times").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"),
    ]
    total = counted.agg(F.sum("count")).first()[0] or 0
    near = linked.join(F.broadcast(judged.where(F.col("count") * FREQUENT >= total)), "pair", "left")
    rare = near.where(F.col("best").isNull()).select("_row", "pair", "times").join(judged, "pair")
    by_row = near.where(F.col("best").isNotNull()).unionByName(rare).groupBy("_row").agg(*sums)
    found = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_links", "n_best", "count_sum")]
    kept = [c for c in aligned.columns if c not in ("pairs", "times")]
    return rows.select("_row", *kept).join(by_row, "_row", "left").select(*kept, *found)
