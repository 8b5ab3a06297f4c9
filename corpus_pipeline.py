"""A corpus pipeline: from raw documents to packed training sequences.

``STAGES`` names its steps in order. Each takes the documents that the step before
kept and returns documents with the same columns; the last returns the pieces of the
packed sequences. ``run`` applies them one after the other and keeps each result as
Parquet, so a failure repeats one step only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.language_id import fit_languages, identify_languages
from marketlens.llm.line_dedup import drop_lines, removed_lines
from marketlens.llm.near_dedup import near_duplicates
from marketlens.llm.packing import pack_documents
from marketlens.llm.quality_rules import clean_lines
from marketlens.llm.staging import Stage
from marketlens.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is close to a language that the corpus names.

    Null and empty texts and those without a letter name none and go. Repeated rows are
    judged one by one. Without any row that names a language nothing is left.
    """
    plain, name = _placed(docs)
    judged = identify_languages(plain, fit_languages(docs), keep=tuple(plain.columns), text=name["text"])
    return judged.where(~F.col("rejected")).select(*plain.columns).toDF(*docs.columns)


def clean_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of good quality, without their navigation and boilerplate lines.

    Null and empty texts go, as do those of fewer than 50 words. Repeated rows are judged
    one by one.
    """
    plain, name = _placed(docs)
    others = tuple(c for c in plain.columns if c not in (name["doc_id"], name["text"]))
    cleaned = clean_lines(plain, id=name["doc_id"], text=name["text"], keep=others).where("kept").withColumnRenamed("clean_text", name["text"])
    return _counted(cleaned.select(*plain.columns).toDF(*docs.columns))


def distinct_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that nearly repeat a line of an earlier one.

    Documents that lose all their words go; null texts stay. Rows that repeat an id lose
    the same lines.
    """
    return _counted(drop_lines(docs, removed_lines(spark, docs)))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies.

    Null and wordless texts are copies of nothing and stay. Rows that repeat an id share
    its verdict.
    """
    copies = near_duplicates(spark, docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens, each piece with its token ids; a null text is one end."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), with_ids=True)


def _placed(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with columns named by their place, so none clashes with a step's own, and each one's new name."""
    names = {c: f"column{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def _counted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` as long as the changed text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


STAGES = [
    ("language", known_language),
    ("quality", clean_text),
    ("lines", distinct_lines),
    ("near duplicates", distinct_documents),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    stage = Stage(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage.table(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
