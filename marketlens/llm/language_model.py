"""Scores texts with a hierarchical Pitman-Yor language model trained on the corpus.

Every previous word is a restaurant, and all of them order from one parent restaurant,
whose own dishes come from an even choice of words. A word's customers are its
occurrences after a previous word; tables they open are customers of the parent.
Seatings are sampled in sweeps: given the tables of the sweep before, the seatings of
different pairs of words are independent, so a sweep joins the pairs with the table of
restaurants and sums their new tables. Probabilities are averaged over the last sweeps.
A pair that occurs once always has one table and takes no part in the sweeps. Nor does
a word that occurs once: its restaurant has one customer, and it is ordered by one table.

Texts are tokenized once into blocks with a vocabulary of their own. Each block deals its
distinct pairs of words, as arrays of hashes, to parts that add up all blocks' counts and
answer with the totals. From then on only pairs that occur more than once are rows, and
only until the last sweep: a seating follows from a pair's count and its two restaurants,
so blocks repeat the seatings of their own pairs when they score. They get the restaurants
of their words the same way as the totals: as arrays, from parts that hold them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import arrays
from marketlens.llm.staging import Stage

#: Sweeps in all, and the last ones, which are averaged.
SWEEPS, AVERAGED = 4, 2
#: Concentration of the previous words' restaurants and of their parent.
STRENGTH, PARENT_STRENGTH = 1.0, 1.0
#: Tokens of a block.
BLOCK_TOKENS = 1 << 20
#: The word that ends each text; a text's first word follows it.
END = 0
#: What a restaurant's row counts.
_COUNTS = ("count", "tables", "ordered", "parent_tables")
_BLOCK = "block long, docs array<long>, held_out array<boolean>, counts binary, tokens binary, words binary"


def _blocks(docs: DataFrame) -> DataFrame:
    """``doc``, ``held_out`` and ``body`` rows as blocks of tokens, numbered by the block's own vocabulary."""

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0
        for part in (part for batch in batches for part in arrays.chunks(batch, "body", rows=4096, size=1 << 23)):
            data, offsets = arrays.text_bytes(part.column("body"))
            data = arrays.ASCII_LOWER[data]
            starts, ends, first = arrays.word_spans(data, offsets)
            counts = np.diff(first) + 1
            words = np.full(int(counts.sum()), END, np.int64)
            inside = np.ones(len(words), bool)
            inside[np.cumsum(counts) - 1] = False
            words[inside] = arrays.hash_spans(data, starts, ends).view(np.int64)
            held.append((part, words, counts))
            size += len(words)
            if size >= BLOCK_TOKENS:
                yield _as_row(number, held)
                number, held, size = number + 1, [], 0
        if held:
            yield _as_row(number, held)

    return docs.mapInArrow(block, _BLOCK)


def _packed(rows: np.ndarray) -> bytes:
    """Rows of integers in few bytes: the first byte of all rows, then the next ones, compressed."""
    return zstandard.compress(np.ascontiguousarray(rows).view(np.uint8).reshape(len(rows), -1).T.tobytes())


def _unpacked(data: bytes, kind: str, columns: int = 1) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(columns * np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind)


def _as_row(number: int, held: list) -> pa.RecordBatch:
    tokens, words = pd.factorize(np.concatenate([x[1] for x in held]))
    lists = [[x for part, _, _ in held for x in part.column(c).to_pylist()] for c in ("doc", "held_out")]
    counts = np.concatenate([x[2] for x in held]).astype(np.int64)
    values = [number, *lists, counts.tobytes(), _packed(tokens.astype("<i4")), words.tobytes()]
    kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], ["block", "docs", "held_out", "counts", "tokens", "words"])


@dataclass
class _Block:
    """The arrays of one stored block."""

    tokens: np.ndarray
    counts: np.ndarray
    held_out: np.ndarray

    @classmethod
    def of(cls, row: dict) -> _Block:
        return cls(_unpacked(row["tokens"], "<i4")[:, 0], np.frombuffer(row["counts"], np.int64), np.array(row["held_out"], bool))

    def learns(self) -> np.ndarray:
        return np.repeat(~self.held_out, self.counts)


class _Pairs:
    """The distinct pairs of words in a block: the numbers of the word ``before`` and the ``own`` one in its vocabulary."""

    def __init__(self, block: _Block, words: np.ndarray):
        self._block, self._words = block, words
        self._distinct = arrays.distinct(self._of_tokens())
        self.before, self.own = self._distinct >> 32, self._distinct & 0xFFFFFFFF

    def _of_tokens(self) -> np.ndarray:
        tokens = self._block.tokens.astype(np.int64)
        return np.roll(tokens, 1) << 32 | tokens

    def of_token(self) -> np.ndarray:
        """Which pair each token ends."""
        return np.searchsorted(self._distinct, self._of_tokens())

    def key(self) -> np.ndarray:
        return pair_key(self._words[self.before], self._words[self.own])


def pair_key(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return arrays.mix(word.view(np.uint64) + arrays.mix(context.view(np.uint64), 17), 17)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, _Pairs]]:
    for row in (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
        yield row, _Pairs(_Block.of(row), np.frombuffer(row["words"], np.int64))


def _part_edges(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where the keys of each part begin in sorted ``keys``, and where the last ones end."""
    return np.searchsorted((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), np.arange(parts + 1))


def _with_totals(blocks: DataFrame) -> DataFrame:
    """``blocks`` with ``totals``: for each distinct pair of a block, twice its number of customers in all training texts, and one more in one of its blocks."""
    parts = max(1, blocks.count())

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, pairs in _rows(batches):
            key = pairs.key()
            customers = np.bincount(pairs.of_token()[_Block.of(row).learns()], minlength=len(key))
            order = np.argsort(key)
            key, customers = key[order], customers[order].astype(np.int32)
            edges = _part_edges(key, parts)
            held = [(part, _packed(key[i:j]), _packed(customers[i:j])) for part, (i, j) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if i < j]
            columns = [pa.array([x[c] for x in held], kind) for c, kind in enumerate((pa.int64(), pa.binary(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.full(len(held), row["block"]), pa.int64())], ["part", "keys", "customers", "block"])

    def add_up(part: pa.Table) -> pa.Table:
        keys = [_unpacked(x.as_py(), "<u8")[:, 0] for x in part["keys"]]
        customers = np.concatenate([_unpacked(x.as_py(), "<i4")[:, 0] for x in part["customers"]]).astype(np.int64)
        _, first, of_key = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        totals = 2 * np.bincount(of_key, weights=customers).astype(np.int64)[of_key]
        totals[first] += 1
        answers = np.split(totals, np.cumsum([len(x) for x in keys])[:-1])
        return pa.table({"block": part["block"], "part": part["part"], "totals": pa.array([_packed(x) for x in answers], pa.binary())})

    def attach(block: pa.Table, answers: pa.Table) -> pa.Table:
        (_, pairs), = _rows(iter(block.combine_chunks().to_batches()))
        totals = np.empty(len(pairs.own), np.int64)
        totals[np.argsort(pairs.key())] = np.concatenate([_unpacked(x.as_py(), "<i8")[:, 0] for x in answers.sort_by("part")["totals"]])
        return block.append_column("totals", pa.array([zstandard.compress(totals.tobytes())], pa.binary()))

    dealt = blocks.mapInArrow(deal, "part long, keys binary, customers binary, block long")
    answers = dealt.groupBy("part").applyInArrow(add_up, "block long, part long, totals binary")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(attach, _BLOCK + ", totals binary")


def _totals_of(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct pair's customers in all training texts, and whether this block speaks for the pair."""
    totals = np.frombuffer(zstandard.decompress(row["totals"]), np.int64)
    return totals >> 1, (totals & 1 == 1) & (totals > 1)


def _first_restaurants(blocks: DataFrame) -> DataFrame:
    """Per word, its restaurant with one table for each following word; see ``_by_word``."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, pairs in _rows(batches):
            words = np.frombuffer(row["words"], np.int64)
            customers, speaks = _totals_of(row)
            before, own = pairs.before[speaks], pairs.own[speaks]
            sums = [np.bincount(at, weights=w, minlength=len(words)).astype(np.int64) for at, w in ((before, customers[speaks]), (before, None), (own, None))]
            known = (sums[1] > 0) | (sums[2] > 0)
            yield pa.RecordBatch.from_arrays([pa.array(x[known]) for x in (words, *sums)], ["word", "count", "tables", "ordered"])

    return _summed(blocks.mapInArrow(add_up, "word long, count long, tables long, ordered long"))


def _repeated_pairs(blocks: DataFrame) -> DataFrame:
    """Pairs of words that occur more than once in training texts: ``context``, ``word`` and ``customers``."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, pairs in _rows(batches):
            words = np.frombuffer(row["words"], np.int64)
            customers, speaks = _totals_of(row)
            kept = speaks & (customers > 1)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (words[pairs.before[kept]], words[pairs.own[kept]], customers[kept])], ["context", "word", "customers"])

    return blocks.mapInArrow(select, "context long, word long, customers long")


def seat(customers: np.ndarray, appeal: np.ndarray, discount: float, key: np.ndarray, seed: int) -> np.ndarray:
    """Sampled numbers of tables after ``customers`` took their seats one by one.

    A customer opens a table in proportion to ``appeal``, and joins others in proportion
    to their number less ``discount`` per table. From the 33rd on they come in groups,
    whose expected number of new tables is rounded at random. ``key`` and ``seed`` fix
    the outcome.
    """
    chance = lambda who, step: (arrays.mix(key[who], seed * 4096 + step) >> np.uint64(11)) * 2.0**-53
    tables = np.minimum(customers, 1).astype(np.float64)
    seated, step, left = 1, 0, np.flatnonzero(customers > 1)
    while len(left):
        group = np.minimum(max(1, seated // 8 if seated > 32 else 1), customers[left] - seated)
        others = seated - discount * tables[left]
        if seated <= 32:
            new = chance(left, step) * (appeal[left] + others) < appeal[left]
        else:
            new = np.minimum(np.floor(appeal[left] * np.log1p(group / (appeal[left] + others)) + chance(left, step)), group)
        tables[left] += new
        seated += max(1, seated // 8 if seated > 32 else 1)
        step += 1
        left = left[customers[left] > seated]
    return tables


@dataclass(frozen=True)
class _Totals:
    """What all seatings share: the number of words, all customers and tables of the parent, and the discounts."""

    words: int
    ordered: int
    parent_tables: int
    discount: float
    parent_discount: float

    def even(self) -> float:
        """The parent's appeal of a new table for any one word, unseen ones being one word more."""
        return (PARENT_STRENGTH + self.parent_discount * self.parent_tables) / (self.words + 1)

    def probability[T: (Column, np.ndarray)](self, ordered: T, parent_tables: T) -> T:
        """The parent's probability of words that were ``ordered`` so often and have so many tables there."""
        return (ordered - self.parent_discount * parent_tables + self.even()) / (PARENT_STRENGTH + self.ordered)

    def new_table[T: (Column, np.ndarray)](self, tables: T) -> T:
        """The weight of a new table in restaurants that have ``tables``."""
        return STRENGTH + self.discount * tables


def _by_word(pairs: DataFrame, tables: Column) -> DataFrame:
    """What ``tables`` of pairs add to the restaurants: per word, ``tables`` in its own one, and how many tables everywhere ``ordered`` it."""
    none = F.lit(0).cast("long")
    as_context = F.struct(F.col("context").alias("word"), none.alias("count"), tables.alias("tables"), none.alias("ordered"))
    as_word = F.struct("word", none.alias("count"), none.alias("tables"), tables.alias("ordered"))
    return _summed(pairs.select(F.explode(F.array(as_context, as_word)).alias("s")).select("s.*"))


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("word").agg(*(F.sum(c).alias(c) for c in ("count", "tables", "ordered")))


def _discount(once: int, twice: int) -> float:
    return min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)


def _times(rows: DataFrame, column: str, number: int) -> int:
    return rows.where(F.col(column) == number).count()


def _seat_words(restaurants: DataFrame, totals: _Totals, seed: int) -> DataFrame:
    """``restaurants`` with each word's sampled ``parent_tables``."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, ordered = batch.column("word").to_numpy(), batch.column("ordered").to_numpy()
            tables = seat(ordered, np.full(len(word), totals.even()), totals.parent_discount, word.view(np.uint64), seed)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tables.astype(np.int64))], [*batch.schema.names, "parent_tables"])

    return restaurants.select("word", "count", "tables", "ordered").mapInArrow(sample, "word long, count long, tables long, ordered long, parent_tables long")


def _seat_pairs(repeated: DataFrame, restaurants: DataFrame, totals: _Totals, seed: int) -> DataFrame:
    """``repeated`` pairs that got more than one of the newly sampled ``tables``."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            context, word, customers, appeal = (c.to_numpy() for c in batch.columns)
            tables = seat(customers, appeal, totals.discount, pair_key(context, word), seed).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(x[tables > 1]) for x in (context, word, tables)], ["context", "word", "tables"])

    rooms = restaurants.select(F.col("word").alias("context"), totals.new_table(F.col("tables")).alias("new_table"))
    chances = restaurants.select("word", totals.probability(F.col("ordered"), F.col("parent_tables")).alias("probability"))
    joined = repeated.join(rooms, "context").join(chances, "word")
    appeal = (F.col("new_table") * F.col("probability")).alias("appeal")
    return joined.select("context", "word", "customers", appeal).mapInArrow(sample, "context long, word long, tables long")


def _with_sums(totals: _Totals, restaurants: DataFrame, once: int) -> _Totals:
    """``totals`` with the sums over ``restaurants`` and over ``once`` words that occur once."""
    ordered, parent_tables = restaurants.agg(F.sum("ordered"), F.sum("parent_tables")).first()
    return replace(totals, ordered=(ordered or 0) + once, parent_tables=(parent_tables or 0) + once)


def _restaurants_of_blocks(blocks: DataFrame, samples: list[DataFrame], once: DataFrame) -> DataFrame:
    """Per block and part of its words, in order of their hashes: the ``_COUNTS`` of each word in every sample.

    They are 0 for unknown words, and 1 in all samples for words that occur ``once``.
    """
    parts, times = blocks.count() // 8 + 1, len(samples)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, own in zip(batch.column("block").to_pylist(), batch.column("words"), strict=True):
                words = np.sort(np.frombuffer(own.as_buffer(), np.uint64))
                edges = _part_edges(words, parts)
                held = [(part, words[i:j].tobytes()) for part, (i, j) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if i < j]
                columns = [pa.array([x[c] for x in held], kind) for c, kind in enumerate((pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(np.full(len(held), number), pa.int64())], ["part", "words", "block"])

    def look_up(asked: pa.Table, rows: pa.Table) -> pa.Table:
        known, at = np.unique(rows["word"].to_numpy().view(np.uint64), return_inverse=True)
        counts = np.zeros((len(known) + 1, times, len(_COUNTS)), np.int64)
        sample = rows["sample"].to_numpy()
        for c, name in enumerate(_COUNTS):
            counts[at, sample, c] = rows[name].to_numpy()
        counts[at[sample < 0]] = 1
        answers = []
        for words in asked["words"]:
            words = np.frombuffer(words.as_buffer(), np.uint64)
            place = np.searchsorted(known, words)
            place[np.append(known, 0)[place] != words] = len(known)
            answers.append(_packed(counts[place]))
        return pa.table({"block": asked["block"], "part": asked["part"], "counts": pa.array(answers, pa.binary())})

    part = F.shiftrightunsigned(F.shiftrightunsigned("word", 32) * parts, 32).alias("part")
    known = [*enumerate(samples), (-1, once.withColumn("parent_tables", F.lit(1).cast("long")))]
    rows = reduce(DataFrame.unionByName, (sample.select(part, F.lit(i).alias("sample"), "word", *_COUNTS) for i, sample in known))
    dealt = blocks.select("block", "words").mapInArrow(deal, "part long, words binary, block long")
    return dealt.groupBy("part").cogroup(rows.groupBy("part")).applyInArrow(look_up, "block long, part long, counts binary")


def score_texts(spark: SparkSession, docs: DataFrame, id: str = "doc_id", text: str = "text", held_out: str = "held_out") -> DataFrame:
    """Per row: ``id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score`` and ``perplexity``.

    The model learns from rows whose ``held_out`` is false (null counts as false) and
    scores all. Tokens are words between ASCII white space, A-Z in lower case, and one
    end. ``score`` is the model's log10 probability of the text, ``base_score`` that of
    single words with one added to each count, and ``n_known`` counts tokens that occur
    in training texts.

    A null text counts as empty and is one end. Repeated rows each count. Without
    training rows every word is equally likely. Other columns are ignored.
    """
    stage, sweeps = Stage(spark, "language-model"), Stage(spark, "language-model-sweeps")
    rows = docs.select(F.col(id).cast("long").alias("doc"), F.coalesce(F.col(held_out), F.lit(False)).alias("held_out"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("body"))
    renew = stage.versions("blocks")
    blocks = renew(_with_totals(renew(_blocks(rows))))
    repeated = sweeps.table(_repeated_pairs(blocks), "repeated-pairs")
    first = sweeps.table(_first_restaurants(blocks), "first-restaurants")
    words, tokens, pairs, ordered = (x or 0 for x in first.agg(F.count("*"), F.sum("count"), F.sum("tables"), F.sum("ordered")).first())
    once, first_again = first.where(F.col("count") == 1), first.where(F.col("count") > 1)
    n_once = once.count()
    discount = _discount(pairs - repeated.count(), _times(repeated, "customers", 2))
    totals = _Totals(words, ordered, words, discount, _discount(_times(first, "ordered", 1), _times(first, "ordered", 2)))
    restaurants = sweeps.table(_seat_words(first_again, totals, 0), "restaurants")
    totals = _with_sums(totals, restaurants, n_once)
    samples = [(restaurants, totals)]
    for sweep in range(1, SWEEPS + 1):
        more = _by_word(_seat_pairs(repeated, restaurants, totals, sweep), F.col("tables") - 1)
        restaurants = sweeps.table(_seat_words(_summed(first_again.unionByName(more)), totals, sweep), "restaurants")
        totals = _with_sums(totals, restaurants, n_once)
        samples = [*samples, (restaurants, totals)][-AVERAGED - 1 :]

    # Each averaged sweep seated the pairs by the restaurants of the sweep before it.
    restaurants_of = stage.table(_restaurants_of_blocks(blocks, [sample for sample, _ in samples], once), "restaurants-of-blocks")
    sweeps.delete()
    sums = [each for _, each in samples]

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        (row, pairs), = _rows(iter(block.combine_chunks().to_batches()))
        own, (customers, _) = _Block.of(row), _totals_of(row)
        found = np.concatenate([_unpacked(x.as_py(), "<i8", len(sums) * len(_COUNTS)) for x in answers.sort_by("part")["counts"]])
        counts = np.empty_like(found)
        counts[np.argsort(np.frombuffer(row["words"], np.uint64))] = found
        count, tables, ordered, parent_tables = np.moveaxis(counts.reshape(-1, len(sums), len(_COUNTS)), 2, 0)
        count = count[:, 0].astype(np.float64)
        parent = np.stack([each.probability(ordered[:, i], parent_tables[:, i]) for i, each in enumerate(sums)], axis=1)
        new_table = np.stack([each.new_table(tables[:, i]) for i, each in enumerate(sums)], axis=1)

        chance = customers.astype(np.float64)
        repeated = np.flatnonzero(customers > 1)
        chance[customers == 1] -= discount
        before, word, key = pairs.before[repeated], pairs.own[repeated], pairs.key()[repeated]
        for i in range(AVERAGED):
            seated = seat(customers[repeated], new_table[before, i] * parent[word, i], discount, key, SWEEPS - AVERAGED + 1 + i)
            chance[repeated] -= discount * seated / AVERAGED
        for i in range(1, AVERAGED + 1):
            chance += new_table[pairs.before, i] * parent[pairs.own, i] / AVERAGED
        chance = (chance / (STRENGTH + count[pairs.before]))[pairs.of_token()]
        edges = np.cumsum(own.counts) - own.counts
        per_text = lambda values: np.add.reduceat(values, edges)
        base = np.log10((count + 1) / (tokens + 1 * (words + 1)))
        total = per_text(np.log10(chance))
        return pa.table({
            "doc": pa.array(row["docs"], pa.int64()), "held_out": own.held_out, "n_tokens": own.counts, "n_known": per_text((count > 0)[own.tokens].astype(np.int64)),
            "base_score": per_text(base[own.tokens]), "score": total, "perplexity": 10 ** np.minimum(-total / own.counts, 300),
        })

    result = blocks.groupBy("block").cogroup(restaurants_of.groupBy("block")).applyInArrow(score, "doc long, held_out boolean, n_tokens long, n_known long, base_score double, score double, perplexity double")
    return result.select(F.col("doc").alias(id), "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score", "perplexity")
