"""Order-preserving packing of documents into training sequences.

Documents are tokenized and laid end to end. Dynamic programming chooses where
sequences end: padding costs its length, a cut inside a document costs more in the
middle of a sentence than at its end, a cut between documents is free. The best
predecessor of every cut lies in a window of one sequence length, whose minimum a
monotone queue yields in constant time. A task packs its own run of documents, so
nothing is shuffled, and the last tokens of a task go into sequences whose lengths
are powers of two, which need no padding.
"""

from __future__ import annotations

import json
import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from marketlens.llm import arrays
from marketlens.llm.word_ids import WordIds, ragged, word_pieces

#: Cost, in padded tokens, of a sequence end after a sentence and within one.
SENTENCE_CUT, INNER_CUT = 4, 16
#: Longest stretch of tokens without a place to cut.
STEP = 32
#: Tokens held before sequences are settled.
BUFFER = 1 << 20
#: White space beyond ASCII, as UTF-8 bytes; tokenizers treat it like a blank.
WIDE_BLANKS = (0xC285, 0xC2A0, 0xE19A80, *range(0xE28080, 0xE2808B), 0xE280A8, 0xE280A9, 0xE280AF, 0xE2819F, 0xE38080)
#: How a byte-level BPE cuts text before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CLOSES = np.zeros(256, bool)
_CLOSES[list(b".!?")] = True


def best_cuts(places: np.ndarray, costs: np.ndarray, window: int, last: bool) -> np.ndarray:
    """Indexes of the chosen cuts, the first and the last place included.

    ``places`` ascend, at most ``window`` apart. With ``last``, what follows the
    last but one cut needs no padding.
    """
    at, cost = places.tolist(), costs.tolist()
    end = len(at) - 1
    best, before = [0] * len(at), [0] * len(at)
    queue = deque([(at[0], at[0], 0)])
    for j in range(1, len(at)):
        here = at[j]
        while queue[0][1] < here - window:
            queue.popleft()
        if last and j == end:
            _, before[j] = min((best[i] + 4 * (here - place).bit_count(), i) for _, place, i in queue)
            break
        least, _, before[j] = queue[0]
        best[j] = least + window - here + cost[j]
        key = best[j] + here
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, here, j))
    chosen = [end]
    while chosen[-1] > 0:
        chosen.append(before[chosen[-1]])
    return np.array(chosen[::-1])


class _Packer:
    """The documents of one task that are not in a finished sequence yet."""

    def __init__(self, window: int, task: int, name_type: pa.DataType, with_ids: bool):
        self.window, self.next_sequence, self.name_type, self.with_ids = window, task << 40, name_type, with_ids
        self.ids, self.places, self.costs = np.zeros(0, np.uint32), np.zeros(1, np.int64), np.zeros(1, np.int64)
        self.names: list = []
        self.first = self.sizes = np.zeros(0, np.int64)

    def add(self, names: list, ids: np.ndarray, doc_ends: np.ndarray, places: np.ndarray, costs: np.ndarray) -> None:
        base, sizes = len(self.ids), np.diff(doc_ends, prepend=0)
        self.names += names
        self.first = np.concatenate([self.first, base + doc_ends - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.places = np.concatenate([self.places, base + places])
        self.costs = np.concatenate([self.costs, costs])
        self.ids = np.concatenate([self.ids, ids])

    def settle(self, last: bool) -> list[pa.Array]:
        """The columns of the finished pieces: all that are left, or all but those of the last two sequences."""
        cuts = self.places[best_cuts(self.places, self.costs, self.window, last)]
        if last:
            rest = int(cuts[-1] - cuts[-2])
            powers = [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]
            cuts = np.concatenate([cuts[:-1], cuts[-2] + np.cumsum(powers, dtype=np.int64)])
        else:
            cuts = cuts[: max(2, len(cuts) - 2)]
        end = int(cuts[-1])
        edges = arrays.distinct(np.concatenate([cuts, self.first[(self.first > 0) & (self.first < end)]]))
        at, lengths = edges[:-1], np.diff(edges)
        doc = np.searchsorted(self.first, at, side="right") - 1
        sequence = np.searchsorted(cuts, at, side="right") - 1
        sums = [zlib.crc32(self.ids[i : i + n].tobytes()) for i, n in zip(at.tolist(), lengths.tolist(), strict=True)]
        numbers = [at - self.first[doc], lengths, sums, self.sizes[doc], self.next_sequence + sequence, at - cuts[sequence]]
        columns = [pa.array([self.names[i] for i in doc], self.name_type), *(pa.array(x, pa.int64()) for x in numbers)]
        if self.with_ids:
            columns.append(pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(self.ids[:end], pa.int32())))
        self.next_sequence += len(cuts) - 1
        done = int(np.searchsorted(self.first + self.sizes, end, side="right"))
        self.names, self.first, self.sizes = self.names[done:], self.first[done:] - end, self.sizes[done:]
        later = self.places > end
        self.places = np.concatenate([[0], self.places[later] - end])
        self.costs = np.concatenate([[0], self.costs[later]])
        self.ids = self.ids[end:]
        return columns


def _places(doc_ends: np.ndarray, sentence_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where sequences may end, at most ``STEP`` tokens apart, and the cost of each place."""
    places = arrays.distinct(np.concatenate([doc_ends, sentence_ends]))
    gaps = np.diff(places, prepend=0)
    more = (gaps - 1) // STEP
    inner = np.repeat(places - gaps, more) + STEP * ragged(np.ones(len(more), np.int64), more)
    costs = np.concatenate([np.where(np.isin(places, doc_ends), 0, SENTENCE_CUT), np.full(len(inner), INNER_CUT)])
    places = np.concatenate([places, inner])
    order = np.argsort(places)
    return places[order], costs[order]


def _ranks(model: dict) -> dict[bytes, int] | None:
    """Token bytes and ids of a byte-level BPE whose merges stand in the order of their ids, else None."""
    ids = model["vocab"]
    merges = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merges != sorted(merges):
        return None
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    return {bytes(byte_of[c] for c in token): i for token, i in ids.items() if all(c in byte_of for c in token)}


@lru_cache(1)
def _encoder(text: str) -> WordIds:
    """Ids of words by the tokenizer; short words go through a faster encoder of the same vocabulary where there is one."""
    from tiktoken import Encoding
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(text)
    tokenizer.encode_special_tokens = True
    model = json.loads(text)
    split = model["pre_tokenizer"]
    if (split["type"], split["add_prefix_space"], split["use_regex"], model["normalizer"]) != ("ByteLevel", False, True, None):
        raise ValueError("the tokenizer must be a plain byte-level BPE")
    ranks = _ranks(model["model"])
    if ranks is None:
        return WordIds(lambda words: [x.ids for x in tokenizer.encode_batch_fast(words, add_special_tokens=False)])
    for special in model["added_tokens"]:
        ranks.pop(special["content"].encode(), None)
    fast = Encoding("words", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return WordIds(lambda words: [fast.encode_ordinary(w) if len(w) < 1000 else tokenizer.encode(w, add_special_tokens=False).ids for w in words])


def tokenize(encode: WordIds, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ids of a text column with ``end_id`` after each text, each text's last place, and the sentence ends."""
    data, offsets = arrays.text_bytes(column)
    starts, ends, first = word_pieces(data, offsets, arrays.WHITE, WIDE_BLANKS)
    ids, counts = encode(data, starts, ends)
    upto = np.concatenate([[0], np.cumsum(counts)])
    doc_ends = upto[first[1:]] + np.arange(1, len(column) + 1)
    whole = np.full(int(doc_ends[-1]), end_id, np.uint32)
    inside = np.ones(len(whole), bool)
    inside[doc_ends - 1] = False
    whole[inside] = ids
    closing = np.flatnonzero(_CLOSES[data[ends - 1]] | (data[np.minimum(ends, len(data) - 1)] == 0x0A))
    return whole, doc_ends, upto[closing + 1] + np.searchsorted(first, closing, side="right") - 1


def pack_documents(docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text", window: int = 2048, end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """One row per piece of a document in a sequence of at most ``window`` tokens.

    ``tokenizer`` is the path of a byte-level BPE in the ``tokenizers`` JSON format;
    every document's ids are followed by ``end_id``. Returns ``id``, ``start`` (the
    document's ids before the piece), ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id``, ``offset`` in the
    sequence and, with ``with_ids``, the ``ids`` themselves.

    A null or empty text is one ``end_id``. Repeated rows and null ids are packed
    like all others; other columns are ignored; no rows give no pieces.
    """
    with open(tokenizer, encoding="utf-8") as file:
        model = file.read()
    schema = T.StructType([T.StructField(id, docs.schema[id].dataType), *(T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"))])
    if with_ids:
        schema = schema.add("ids", T.ArrayType(T.IntegerType()))
    arrow = to_arrow_schema(schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(model)
        packer = _Packer(window, TaskContext.get().partitionId(), arrow.field(0).type, with_ids)
        for batch in batches:
            for part in arrays.chunks(batch, "body", rows=4096, size=1 << 23):
                ids, doc_ends, sentence_ends = tokenize(encode, part.column("body"), end_id)
                packer.add(part.column("name").to_pylist(), ids, doc_ends, *_places(doc_ends, sentence_ends))
                if len(packer.ids) >= BUFFER:
                    yield pa.RecordBatch.from_arrays(packer.settle(last=False), schema=arrow)
        if len(packer.ids):
            yield pa.RecordBatch.from_arrays(packer.settle(last=True), schema=arrow)

    return docs.select(F.col(id).alias("name"), F.col(text).cast("string").alias("body")).mapInArrow(pack, schema)
