"""The corpus operators with production settings, over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.fill_middle import move_middles, restored_text
from marketlens.llm.language_id import fit_languages, identify_languages
from marketlens.llm.language_model import score_texts
from marketlens.llm.licence_scan import scan_licences
from marketlens.llm.line_dedup import removed_lines
from marketlens.llm.near_dedup import near_duplicates
from marketlens.llm.packing import pack_documents
from marketlens.llm.piece_encoding import encode_pieces
from marketlens.llm.quality_rules import clean_lines
from marketlens.llm.staging import Stage
from marketlens.llm.token_alignment import align_tokens, rate_links
from marketlens.llm.top_products import top_products
from marketlens.llm.toxicity import fit_toxicity, score_toxicity
from marketlens.llm.web_archives import archive_records, read_bundles, write_bundles
from marketlens.sources.tables import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int, id: str = "doc_id") -> Column:
    """Which of ``folds`` equal parts a row belongs to, by the checksum of its id."""
    return F.crc32(F.col(id).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of those that name one."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", F.coalesce(_fold(3) == 1, F.lit(False)))
    model = fit_languages(docs.where(~F.col("held_out")))
    return identify_languages(docs, model, keep=("doc_id", "held_out"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that documents name or quote."""
    return scan_licences(read_table(spark, tables_dir, "documents"))


def document_line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether its cleaned text is worth keeping."""
    return clean_lines(read_table(spark, tables_dir, "documents")).drop("clean_text")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their runs of four words; one of each group is kept."""
    return near_duplicates(spark, read_table(spark, tables_dir, "documents"), shingle=4)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, their byte spans and its decoded text, as counts and digests."""
    pieces = encode_pieces(read_table(spark, tables_dir, "documents"), _tokenizer("piece_bpe_32k.model"))
    return pieces.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
        F.xxhash64("begins", "ends").alias("spans_hash"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's record after a round trip through seekable web archives."""
    stage = Stage(spark, "web-archives")
    folder = stage.path("bundles")
    index = stage.table(write_bundles(archive_records(read_table(spark, tables_dir, "pages")), folder), "index")
    page = lambda record: F.when(record.startswith("urn:page:"), F.substring(record, 10, 20).cast("long"))
    held = F.col("payload").isNotNull()
    return read_bundles(index, folder).select(
        page(F.col("record")).alias("page_id"),
        F.when(held, F.length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(held, F.sha1("payload")).otherwise(F.col("digest")).alias("payload_digest"),
        F.col("type").alias("record_type"),
        page(F.col("refers_to")).alias("refers_to"),
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest inner products of every hundredth embedding, on a grid of 1/1024."""
    finite = (F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(1024 * x.cast("double")))
    rows = read_table(spark, tables_dir, "embeddings").where(finite).select(F.col("vec_id").alias("id"), vector.alias("vector"))
    found = top_products(spark, rows, rows.where(F.col("id") % 100 == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def repeated_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its lines nearly repeat a kept line, and which ones."""
    docs = read_table(spark, tables_dir, "documents")
    removed = removed_lines(spark, docs).groupBy("doc_id").agg(F.sort_array(F.collect_set("line_no")).alias("removed_lines"))
    lines = F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long")
    joined = docs.select("doc_id", lines.alias("n_lines")).join(removed, "doc_id", "left")
    return joined.select("doc_id", "n_lines", F.coalesce(F.size("removed_lines"), F.lit(0)).cast("long").alias("n_removed"), "removed_lines")


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is under a model of six sevenths of the corpus."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", F.coalesce(_fold(7) == 2, F.lit(False)))
    return score_texts(spark, docs)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from four fifths of the labelled ones."""
    learned = lambda table: read_table(spark, tables_dir, table).where(_fold(5) != 0)
    docs = read_table(spark, tables_dir, "documents")
    scored = score_toxicity(docs, fit_toxicity(learned("documents"), learned("labels")))
    return scored.select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"), "begins", "ends"
    )


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document's tokens line up between a byte-level BPE and a SentencePiece model."""
    docs = read_table(spark, tables_dir, "documents")
    aligned = align_tokens(docs, _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return rate_links(spark, aligned.withColumn("groups_sha256", digest).drop("groups"))


def fill_in_middle_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle training text, and a check that the text can be restored."""
    moved = move_middles(read_table(spark, tables_dir, "documents"))
    digest = lambda c: F.sha2(c.cast("binary"), 256)
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        digest(F.col("output")).alias("output_sha256"), digest(restored_text(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )
