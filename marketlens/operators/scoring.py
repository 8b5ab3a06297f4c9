"""Batch inference of a text classifier over comment chunks.

The model is loaded once per task by a caller-supplied factory and applied to
Arrow batches through an iterator pandas UDF, so the JVM ships whole column
batches to Python and the model is never reloaded per row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.forum import NEGATIVE_WORDS, POSITIVE_WORDS

# A classifier maps a list of texts to (labels, positive-class scores).
Classifier = Callable[[Sequence[str]], tuple[Sequence[str], Sequence[float]]]


class LexiconClassifier:
    """A dependency-free stand-in classifier: the word-list score of
    ``marketlens.operators.forum.lexicon_score``, labelled at 0.5."""

    def __init__(self, positive=POSITIVE_WORDS, negative=NEGATIVE_WORDS):
        self.positive = frozenset(positive)
        self.negative = frozenset(negative)

    def __call__(self, texts: Sequence[str]) -> tuple[list[str], list[float]]:
        labels, scores = [], []
        for text in texts:
            tokens = (text or "").lower().split()
            p = sum(t in self.positive for t in tokens)
            q = sum(t in self.negative for t in tokens)
            s = (p + 1) / (p + q + 2)
            scores.append(s)
            labels.append("positive" if s >= 0.5 else "negative")
        return labels, scores


def score_chunks(chunks: DataFrame, load_model: Callable[[], Classifier] = LexiconClassifier) -> DataFrame:
    """Label and score every chunk with the classifier built by ``load_model``.

    Returns comment_id, chunk_no, label, score.
    """

    @F.pandas_udf("label string, score double")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = load_model()
        for texts in batches:
            labels, scores = model(texts.tolist())
            yield pd.DataFrame({"label": list(labels), "score": list(scores)})

    return chunks.select("comment_id", "chunk_no", classify("chunk_text").alias("_s")).select(
        "comment_id", "chunk_no", "_s.label", "_s.score"
    )
