"""Toxic spans and document scores by a linear-chain conditional random field.

Words are the tokens of a chain, one chain per text. Each is tagged as toxic or not
from its own letters (the whole word and its beginnings, so inflected forms count
together) and from the tags beside it. Forward-backward marginals give every word a
probability; these and the text's length give the document's score, and runs of
words that are likelier toxic than not are the offending spans.

Documents carry the labels, words do not. So a word of a toxic document is labelled
toxic if it, or one of its beginnings, is far commoner in toxic documents than in
others; all other words are labelled clean. The field is trained on those words.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from marketlens.llm import arrays

#: Lengths, in bytes, of the beginnings of a word that serve as its features.
BEGINNINGS = range(3, 9)
#: Weights of the model; features share them by hash.
WEIGHTS = 1 << 18
#: A word is toxic evidence if its share of toxic documents is this many times (as a
#: logarithm) its share of others, and chance would do this once in exp(12) words.
EVIDENCE, CHANCE = 3.0, 12.0
#: Words of the sample that the field is trained on, and its training steps.
TRAINED_WORDS, STEPS = 1 << 18, 30

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def marginals(weights: np.ndarray, moves: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of tag 1 at every place, and the expected number of moves between tags.

    ``weights`` are log-odds of tag 1 by the place alone, ``moves`` (2 x 2) the weights
    of a tag after another, ``first`` where each chain begins, and the end. All chains
    run together: each place has a matrix, and products over ever longer stretches are
    formed by doubling. A chain's first matrix has equal rows, so nothing passes from
    one chain to the next.
    """
    n = len(weights)
    if n == 0:
        return np.zeros(0), np.zeros((2, 2))
    lengths = np.diff(first)
    begins, lasts = first[:-1][lengths > 0], first[1:][lengths > 0] - 1
    odds = np.exp(np.clip(weights, -30, 30))
    step = np.exp(moves)[:, :, None] * np.stack([np.ones(n), odds])[None]
    step[:, :, begins] = np.stack([np.ones(len(begins)), odds[begins]])[None]
    after = np.ones((2, 2, n))
    after[:, :, :-1] = step[:, :, 1:]
    after[:, :, lasts] = 1.0
    stride, longest = 1, int(lengths.max())
    before = step.copy()
    while stride < longest:
        before[:, :, stride:] = _product(before[:, :, :-stride], before[:, :, stride:])
        after[:, :, :-stride] = _product(after[:, :, :-stride], after[:, :, stride:])
        stride *= 2
    forward, backward = before[0], after[:, 0]
    both = forward * backward
    inner = np.ones(n, bool)
    inner[begins] = False
    at = np.flatnonzero(inner)
    pairs = forward[:, None, at - 1] * step[:, :, at] * backward[None, :, at]
    return both[1] / both.sum(0), (pairs / pairs.sum((0, 1))).sum(2)


def _product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Products of 2 x 2 matrices, scaled to a largest entry of 1."""
    out = np.empty(right.shape)
    for i in (0, 1):
        out[i] = left[i, 0] * right[0] + left[i, 1] * right[1]
    return out / out.max((0, 1))


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = arrays.text_bytes(column)
    data = arrays.ASCII_LOWER[data]
    return data, *arrays.word_spans(data, offsets, _LETTERS)


def _slots(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The weights that each word uses, one column for the whole word and one per beginning."""
    hashes = [arrays.hash_spans(data, starts, ends, 1), *(arrays.hash_spans(data, starts, np.minimum(starts + k, ends)) for k in BEGINNINGS)]
    return np.stack([(h % np.uint64(WEIGHTS)).astype(np.int32) for h in hashes], axis=1)


class ToxicityModel:
    """Weights of the field and of the document score."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray, document: np.ndarray):
        self.weights, self.moves, self.document = weights, moves, document

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez_compressed(out, weights=self.weights.astype(np.float32), moves=self.moves, document=self.document)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, blob: bytes) -> ToxicityModel:
        held = np.load(io.BytesIO(blob))
        return cls(held["weights"], held["moves"], held["document"])

    def words(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each word's toxic probability, its first byte and end, and where each text's words begin."""
        data, starts, ends, first = _words(column)
        odds = self.weights[0] + sum((self.weights[s] for s in _slots(data, starts, ends).T), np.zeros(len(starts)))
        return marginals(odds, self.moves, first)[0], starts, ends, first

    def documents(self, toxic: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Each text's score from its words' probabilities."""
        return 1 / (1 + np.exp(-_measures(toxic, first) @ self.document))


def _measures(toxic: np.ndarray, first: np.ndarray) -> np.ndarray:
    """What a document's score rests on: its toxic words and its length, as logarithms.

    Small probabilities are left out, so that many words of a slight suspicion do not add up.
    """
    total = np.concatenate([[0.0], np.cumsum(np.where(toxic >= 0.1, toxic, 0.0))])
    return np.stack([np.ones(len(first) - 1), np.log(np.diff(total[first]).clip(0) + 0.1), np.log(np.diff(first) + 30.0)], axis=1)


def _evidence(slots: np.ndarray, docs: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Whether each word of a toxic document counts as toxic, by the documents that hold it or a beginning of it."""
    marked = np.zeros(len(slots), bool)
    sizes = toxic.sum(), (~toxic).sum()
    for column in slots.T:
        held = arrays.distinct(column.astype(np.int64) * len(toxic) + docs)
        feature, doc = held // len(toxic), held % len(toxic)
        hits, others = (np.bincount(feature[toxic[doc] == side], minlength=WEIGHTS) for side in (True, False))
        ratio = np.log((hits + 0.5) / (sizes[0] + 1)) - np.log((others + 0.5) / (sizes[1] + 1))
        share = sizes[0] / len(toxic)
        surprise = hits * np.log(np.maximum(hits, 1) / (hits + others).clip(1) / share) + others * np.log(np.maximum(others, 1) / (hits + others).clip(1) / (1 - share))
        marked |= ((ratio >= EVIDENCE) & (surprise >= CHANCE))[column]
    return marked & toxic[docs]


def _train_field(slots: np.ndarray, tags: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights and moves that make the given tags likeliest, by gradient steps of adaptive size."""
    kind, at = np.unique(slots[:, 0].astype(np.int64) << 32 | slots[:, -1], return_index=True, return_inverse=True)[1:]
    kinds = slots[kind]
    weights, moves = np.zeros(WEIGHTS), np.zeros((2, 2))
    # What holds for every word goes into the common weight, so unknown words count as mostly clean.
    weights[0] = np.log((tags.sum() + 0.5) / (len(tags) - tags.sum() + 0.5))
    steps, move_steps = np.full(WEIGHTS, 1e-6), np.full((2, 2), 1e-6)
    inner = np.ones(len(tags), bool)
    inner[first[:-1][np.diff(first) > 0]] = False
    after = np.flatnonzero(inner)
    seen = np.bincount(2 * tags[after - 1] + tags[after], minlength=4).reshape(2, 2)
    for _ in range(STEPS):
        likely, expected = marginals((weights[0] + weights[kinds].sum(1))[at], moves, first)
        miss = np.bincount(at, tags - likely, len(kinds))
        change = np.bincount(kinds.ravel(), np.repeat(miss, kinds.shape[1]), WEIGHTS) - 0.05 * weights
        change[0] += miss.sum()
        steps += change**2
        weights += 0.5 * change / np.sqrt(steps)
        turn = seen - expected - 0.05 * moves
        move_steps += turn**2
        moves += 0.1 * turn / np.sqrt(move_steps)
    return weights, moves


def _train_document(measures: np.ndarray, toxic: np.ndarray, shares: tuple[float, float]) -> np.ndarray:
    """Logistic regression of the labels, each label weighing as much as its share of the labelled rows."""
    weight = np.where(toxic, shares[1] / max(toxic.sum(), 1), shares[0] / max((~toxic).sum(), 1)) * len(toxic)
    middle = measures.mean(0)
    middle[0] = 0
    measures, found = measures - middle, np.zeros(measures.shape[1])
    for _ in range(30):
        likely = 1 / (1 + np.exp(-measures @ found))
        slope = measures.T @ (weight * (toxic - likely)) - 0.1 * found
        curve = (measures * (weight * likely * (1 - likely))[:, None]).T @ measures + 0.1 * np.eye(len(found))
        found += np.linalg.solve(curve, slope)
    found[0] -= found @ middle
    return found


def train(column: pa.Array, toxic: np.ndarray, shares: tuple[float, float]) -> ToxicityModel:
    """A model of labelled texts.

    Near copies would make any word that they share look telling. So of texts with an
    equal smallest hash of their word runs, in any of three hashings, one is used.
    """
    data, starts, ends, first = _words(column)
    runs, row = arrays.word_shingles(arrays.hash_spans(data, starts, ends), first, 4)
    kept = np.arange(len(column))
    for turn in range(3):
        least = np.full(len(column), np.iinfo(np.uint64).max, np.uint64)
        np.minimum.at(least, row, arrays.mix(runs, turn))
        kept = np.sort(kept[np.unique(least[kept], return_index=True)[1]])
    # Labels alternate, so the part that the field is trained on holds both alike.
    turn = np.where(toxic[kept], np.cumsum(toxic[kept]), np.cumsum(~toxic[kept]))
    kept = kept[np.argsort(turn, kind="stable")]
    column, toxic = column.take(pa.array(kept)), toxic[kept]
    if toxic.all() or not toxic.any():
        return _constant(bool(toxic.any()))
    data, starts, ends, first = _words(column)
    slots = _slots(data, starts, ends)
    tags = _evidence(slots, np.repeat(np.arange(len(column)), np.diff(first)), toxic).astype(np.int64)
    chains = first[: max(2, int(np.searchsorted(first, TRAINED_WORDS, side="right")))]
    used = int(chains[-1])
    weights, moves = _train_field(slots[:used], tags[:used], chains)
    model = ToxicityModel(weights, moves, np.zeros(3))
    model.document = _train_document(_measures(model.words(column)[0], first), toxic, shares)
    return model


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic", sample: int = 2000, longest: int = 20_000
) -> ToxicityModel:
    """Learn from at most ``sample`` rows of each label, picked by the hash of their id.

    ``labels`` gives documents a ``label`` of 0 or 1; other values and documents without
    a row are not used, nor are texts of more than ``longest`` characters. One task
    trains on the sample, which these two bounds keep small. Where only one label is
    known the model gives every text that label, and without any labelled text 0.
    """
    known = labels.select(F.col(id).alias("name"), F.col(label).cast("int").alias("mark")).where("name is not null and mark in (0, 1)")
    sizes = {r.mark: r["count"] for r in known.groupBy("mark").count().collect()}
    order = F.xxhash64(F.col("name").cast("string"))
    picked = [known.where(F.col("mark") == mark).orderBy(order, "name").limit(sample) for mark in (0, 1)]
    # At most twice ``sample`` pairs of an id and a label, so this side is safe to send to every task.
    chosen = F.broadcast(picked[0].unionByName(picked[1]))
    texts = docs.select(F.col(id).alias("name"), F.col(text).cast("string").alias("body")).where(F.length("body") <= longest)
    rows = texts.join(chosen, "name").select("mark", "body", order.alias("place"))
    shares = tuple(sizes.get(mark, 0) / max(sum(sizes.values()), 1) for mark in (0, 1))
    arrow = to_arrow_schema(rows.schema)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, arrow).sort_by([("place", "ascending"), ("body", "ascending")])
        if table.num_rows == 0:
            return
        model = train(pa.concat_arrays(table.column("body").chunks), table.column("mark").to_numpy() == 1, shares)
        yield pa.RecordBatch.from_pydict({"model": [model.to_bytes()]})

    fitted = rows.repartition(1).mapInArrow(fit, "model binary").first() if len(sizes) == 2 else None
    return ToxicityModel.from_bytes(bytes(fitted.model)) if fitted else _constant(set(sizes) == {1})


def _constant(toxic: bool) -> ToxicityModel:
    """The model where only one label is known."""
    return ToxicityModel(np.zeros(WEIGHTS), np.zeros((2, 2)), np.array([30.0 if toxic else -30.0, 0.0, 0.0]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``id``, the ``score`` from 0 to 1 (0.5 and more: likelier toxic than not) and the offending spans.

    Spans are runs of words that are each likelier toxic than not; ``begins`` and
    ``ends`` count bytes of the UTF-8 text. Words are runs of letters; letters beyond
    ASCII are not folded. Null and empty texts, and texts without letters, have no spans
    and the score of a text of no words. Repeated rows and null ids are scored like all
    others; other columns are ignored.
    """
    places = T.ArrayType(T.LongType())
    schema = T.StructType([T.StructField(id, docs.schema[id].dataType), T.StructField("score", T.DoubleType()), T.StructField("begins", places), T.StructField("ends", places)])
    arrow = to_arrow_schema(schema)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.chunks(batch, "body", rows=4096):
                toxic, starts, ends, first = model.words(part.column("body"))
                offsets = arrays.text_bytes(part.column("body"))[1]
                begins, upto, at = _spans(toxic >= 0.5, starts, ends, first)
                origin = np.repeat(offsets[:-1], np.diff(at))
                lists = [pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(x - origin)) for x in (begins, upto)]
                yield pa.RecordBatch.from_arrays([part.column("name"), pa.array(model.documents(toxic, first)), *lists], schema=arrow)

    return docs.select(F.col(id).alias("name"), F.col(text).cast("string").alias("body")).mapInArrow(score, schema)


def _spans(marked: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of each run of marked words within a text, and where each text's runs begin."""
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    words = np.flatnonzero(marked)
    opens = np.ones(len(words), bool)
    opens[1:] = (np.diff(words) > 1) | (np.diff(row[words]) > 0)
    closes = np.append(opens[1:], True)[: len(words)]
    return starts[words[opens]], ends[words[closes]], np.searchsorted(row[words[opens]], np.arange(len(first)))
