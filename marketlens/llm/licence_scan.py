"""Licence detection with a generalised suffix automaton over licence templates.

The automaton knows every run of words of every template. A file is streamed
through it once, which gives the longest run that ends at each word. Long runs are
chained in template order into spans, and a span that covers enough of its template
names the licence. Cited licence names count wherever their words stand in a row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from marketlens.llm import arrays
from marketlens.llm.licence_templates import NOTICES, PHRASES

#: Shortest run of template words that counts, and the most words between runs of one span.
LEAST_RUN, MOST_BETWEEN = 6, 40
#: Share of a template that its span must cover.
COVERED = 0.6
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_WORD_BYTES = np.ones(256, bool)
_WORD_BYTES[[*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = False


class SuffixAutomaton:
    """All runs of words of several sequences; each state knows where its runs first end in each of them."""

    def __init__(self, sequences: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, int]] = [{}]
        for number, words in enumerate(sequences):
            last = 0
            for place, word in enumerate(words):
                last = self._extend(last, word)
                self.ends[last].setdefault(number, place)
        for state in sorted(range(1, len(self.next)), key=lambda s: -self.length[s]):
            for number, place in self.ends[state].items():
                known = self.ends[self.link[state]]
                known[number] = min(place, known.get(number, place))

    def _state(self, length: int, link: int, edges: dict[int, int]) -> int:
        self.next.append(edges)
        self.link.append(link)
        self.length.append(length)
        self.ends.append({})
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of the run that leads over ``word`` from ``state``, apart from longer runs."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def long_matches(self, words: list[int], least: int) -> Iterator[tuple[int, int, int]]:
        """(last word, length, state) of each run of ``least`` words or more that cannot be made longer."""
        state = length = 0
        for i, word in enumerate([*words, -1]):
            before = state, length
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            if before[1] >= least and length <= before[1]:
                yield i - 1, before[1], before[0]


class LicenceScanner:
    """The automaton, its vocabulary and the cited names, as word numbers."""

    def __init__(self, notices: dict[str, str], phrases: dict[str, str]):
        texts = [(label, _WORD.findall(text.lower())) for label, text in notices.items()]
        names = [(label, _WORD.findall(text.lower())) for text, label in phrases.items()]
        words = sorted({w for _, own in texts + names for w in own})
        raw = "\n".join(words).encode()
        starts, ends, _ = arrays.word_spans(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]), _WORD_BYTES)
        hashes = arrays.hash_spans(np.frombuffer(raw, np.uint8), starts, ends)
        self.numbers = np.argsort(hashes)
        self.hashes = hashes[self.numbers]
        number = {w: i for i, w in enumerate(words)}
        self.labels = [label for label, _ in texts]
        self.sizes = [len(own) for _, own in texts]
        self.automaton = SuffixAutomaton([[number[w] for w in own] for _, own in texts])
        self.names = [(label, [number[w] for w in own]) for label, own in names]

    def word_numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The template word that each hash stands for, or -1."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.numbers[at], -1)

    def names_at(self, numbers: np.ndarray, row: np.ndarray) -> list[tuple[str, np.ndarray]]:
        """Label and first words of every place where a cited name stands within one row."""
        found = []
        for label, words in self.names:
            at = np.flatnonzero(numbers == words[0])
            at = at[at + len(words) <= len(numbers)]
            for k, word in enumerate(words[1:], 1):
                at = at[numbers[at + k] == word]
            found.append((label, at[row[at] == row[at + len(words) - 1]]))
        return found

    def spans(self, numbers: np.ndarray) -> list[tuple[str, int, int, float]]:
        """(label, first word, word after the last, covered share) of the templates that a text holds."""
        open_spans: dict[int, list[int]] = {}
        best: dict[int, tuple[int, int, int]] = {}
        edges = np.flatnonzero(np.diff(numbers >= 0, prepend=False, append=False))
        for low, high in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            if high - low < LEAST_RUN:
                continue
            for last, length, state in self.automaton.long_matches(numbers[low:high].tolist(), LEAST_RUN):
                first, last = low + last + 1 - length, low + last + 1
                for template, end in self.automaton.ends[state].items():
                    begin, end = end + 1 - length, end + 1
                    span = open_spans.get(template)
                    if not span or begin < span[3] - length // 2 or first - span[1] > MOST_BETWEEN:
                        span = open_spans[template] = [first, last, 0, begin]
                    span[1], span[2], span[3] = last, span[2] + end - max(begin, span[3]), max(end, span[3])
                    if span[2] > best.get(template, (0, 0, 0))[2]:
                        best[template] = tuple(span[:3])
        shares = [(self.labels[t], first, last, covered / self.sizes[t]) for t, (first, last, covered) in best.items()]
        return sorted(x for x in shares if x[3] >= COVERED)


def scan_licences(docs: DataFrame, id: str = "doc_id", text: str = "text", notices: dict[str, str] = NOTICES, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Per row: what licences a text names or holds.

    Returns ``id``, ``n_words``, ``n_base`` (places of cited names), ``first_word`` and
    ``last_word`` (the smallest and largest of them, words from 0, else null),
    ``base_labels``, ``labels`` (with those of notices; both distinct, sorted, joined by
    commas), ``score`` (1 for a cited name, else the largest covered share of a notice,
    else 0) and ``spans`` of notices.

    Words are letters and digits with A-Z in lower case. A null or empty text has none.
    Repeated rows are scanned one by one; other columns are ignored.
    """
    span = T.StructType([T.StructField("label", T.StringType()), T.StructField("first", T.LongType()), T.StructField("end", T.LongType()), T.StructField("covered", T.DoubleType())])
    kinds = {"n_words": "long", "n_base": "long", "first_word": "long", "last_word": "long", "base_labels": "string", "labels": "string", "score": "double"}
    schema = T.StructType([T.StructField(id, docs.schema[id].dataType), *(T.StructField(c, T.StringType() if k == "string" else T.DoubleType() if k == "double" else T.LongType()) for c, k in kinds.items()), T.StructField("spans", T.ArrayType(span))])
    arrow = to_arrow_schema(schema)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenceScanner(notices, phrases)
        for batch in batches:
            for part in arrays.chunks(batch, "body"):
                data, offsets = arrays.text_bytes(part.column("body"))
                data = arrays.ASCII_LOWER[data]
                starts, ends, first = arrays.word_spans(data, offsets, _WORD_BYTES)
                numbers = scanner.word_numbers(arrays.hash_spans(data, starts, ends))
                row = np.repeat(np.arange(part.num_rows), np.diff(first))
                named: list[list[tuple[int, str]]] = [[] for _ in range(part.num_rows)]
                for label, places in scanner.names_at(numbers, row):
                    for place in places.tolist():
                        named[row[place]].append((place - int(first[row[place]]), label))
                out = []
                for i, places in enumerate(named):
                    spans = scanner.spans(numbers[first[i] : first[i + 1]])
                    base = {label for _, label in places}
                    at = [place for place, _ in places]
                    score = 1.0 if places else max((x[3] for x in spans), default=0.0)
                    out.append((int(first[i + 1] - first[i]), len(places), min(at, default=None), max(at, default=None), ",".join(sorted(base)), ",".join(sorted(base | {x[0] for x in spans})), min(score, 1.0), [dict(zip(("label", "first", "end", "covered"), x, strict=True)) for x in spans]))
                columns = [pa.array(x, arrow.field(k + 1).type) for k, x in enumerate(zip(*out, strict=True))]
                yield pa.RecordBatch.from_arrays([part.column("name"), *columns], schema=arrow)

    return docs.select(F.col(id).alias("name"), F.col(text).cast("string").alias("body")).mapInArrow(scan, schema)
