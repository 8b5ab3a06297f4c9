"""A trainable sentiment classifier for comments.

A logistic regression on the words of a text, fitted by Spark over all labelled rows:
each step sums gradients on the executors, so training data never has to fit one
machine. The fitted pipeline can be stored and loaded for scoring.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.forum import WHITESPACE

# Words are what stands between blanks and, besides, each run of letters or digits, so
# "up!" counts as "up" and an emoji as itself. Letter case never matters.
WORDS = (
    r"SELECT *, array_remove(array_distinct(concat(split(_folded, '{blank}'), regexp_extract_all(_folded, '[\\p{{L}}\\p{{N}}]+', 0))), '') AS _words "
    "FROM (SELECT *, lower(upper(coalesce({text}, ''))) AS _folded FROM __THIS__)"
)


def fit_sentiment(labelled: DataFrame, text: str = "comment_content", label: str = "comment_sentiment", features: int = 1 << 18) -> PipelineModel | None:
    """Train on rows labelled 'positive' or 'negative'; None if either label is missing."""
    rows = labelled.filter(F.col(label).isin("positive", "negative"))
    target = (F.col(label) == "positive").cast("double")
    if rows.select(target.alias("_target")).distinct().count() < 2:
        return None
    words = SQLTransformer(statement=WORDS.format(blank=WHITESPACE.replace("\\", "\\\\"), text=text))
    counts = HashingTF(inputCol="_words", outputCol="_features", numFeatures=features, binary=True)
    model = LogisticRegression(featuresCol="_features", labelCol="_target", probabilityCol="_probability", regParam=1e-3, maxIter=50)
    return Pipeline(stages=[words, counts, model]).fit(rows.select(text, target.alias("_target")))


def score_sentiment(texts: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``positive_score`` (0 to 1) and ``predicted``; both NULL without a model."""
    if model is None:
        score = F.lit(None).cast("double")
        scored = texts
    else:
        score = vector_to_array("_probability")[1]
        scored = model.transform(texts)
    rows = scored.select(*texts.columns, score.alias("positive_score"))
    return rows.withColumn("predicted", F.when(F.col("positive_score") >= 0.5, "positive").when(F.col("positive_score") < 0.5, "negative"))


def accuracy_report(scored: DataFrame, label: str = "comment_sentiment") -> DataFrame:
    """One row: labelled rows, the share predicted right, and the share that the commoner label alone would get right."""
    positive = F.count_if(F.col(label) == "positive")
    rows = scored.filter(F.col(label).isin("positive", "negative") & F.col("predicted").isNotNull())
    return rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("predicted") == F.col(label)).cast("double")).alias("accuracy"),
        (F.greatest(positive, F.count(F.lit(1)) - positive) / F.count(F.lit(1))).alias("commoner_label_accuracy"),
    )
