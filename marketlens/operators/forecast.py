"""Probabilities from a few numeric inputs, by logistic regression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_and_forecast(train: DataFrame, rows: DataFrame, features: Sequence[str], label: str, name: str = "probability") -> DataFrame:
    """``rows`` with the probability that ``label`` is true, learned from ``train`` alone.

    A missing feature takes its mean over ``train`` in both tables, so no row is dropped.
    Without both outcomes in ``train`` every probability is NULL.
    """
    means = train.agg(F.count_if(label).alias("_true"), F.count_if(~F.col(label)).alias("_false"), *[F.avg(c).alias(c) for c in features]).first()
    if not (means["_true"] and means["_false"]):
        return rows.withColumn(name, F.lit(None).cast("double"))
    filled = lambda df: df.select("*", *[F.coalesce(F.col(c).cast("double"), F.lit(float(means[c] or 0))).alias(f"_{c}") for c in features])
    assemble = VectorAssembler(inputCols=[f"_{c}" for c in features], outputCol="_features")
    learner = LogisticRegression(featuresCol="_features", labelCol="_label", probabilityCol="_probability", regParam=0.01)
    model = learner.fit(assemble.transform(filled(train)).select("_features", F.col(label).cast("double").alias("_label")))
    return model.transform(assemble.transform(filled(rows))).select(*rows.columns, vector_to_array("_probability")[1].alias(name))
