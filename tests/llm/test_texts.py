"""Quality rules, packing and piece encoding against plain Python on small built texts."""

import os
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketlens.llm.packing import pack_documents
from marketlens.llm.piece_encoding import CharacterMap, encode_pieces
from marketlens.llm.quality_rules import clean_lines

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Texts made up for the tests, odd ones included.
TEXTS = [
    None, "", " ", "\n\n", "one", "a b c a b c a", "it's a  test.\nit's a  test.\n\tfoo | bar | baz | qux\n", "日本語 テスト　🎉 x", "a\x85  b\xa0 c ▁ d▁",
    " ".join(f"word{i % 40}" for i in range(400)) + ".", "# $ % & * < > |", "x" * 3000, "end <|endoftext|> \r\n\r\n  there ", "Clean words go here and stay. " * 3 + "\n" + " ".join(f"w{i}" for i in range(80)) + ".",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "other") for i, text in enumerate(TEXTS)] + [(1, "", "again"), (None, "no name here", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string")


def _expected(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_counts_of_lines_and_words(docs):
    rows = clean_lines(docs).collect()
    assert len(rows) == docs.count()
    for row in rows:
        if row.doc_id is not None:
            assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == _expected(TEXTS[row.doc_id])
            assert row.base_failed == (row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words)


def test_long_texts_count_repeats_like_short_ones(spark):
    text = " ".join(f"w{i}" for i in range(40_000)) + " w1 w2 w3 w4"
    assert clean_lines(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().n_repeat_words == 8


def test_navigation_and_boilerplate_lines_go(spark):
    # Made-up page text.
    prose = "The river runs past the old mill and the children watch it every day. " * 8
    page = f"Home | News | Sport | Weather | More.\n{prose}\nAll rights reserved.\nno closing mark\n"
    rows = {r.doc_id: r for r in clean_lines(spark.createDataFrame([(1, page), (2, "Home | News | Sport | Weather\n" * 30)], "doc_id long, text string")).collect()}
    assert rows[1].clean_text == f"{prose}\n"
    assert not rows[2].kept and rows[2].left < 0.1


def test_whole_lines_are_judged(spark):
    # Made-up lines: good sentences with long blanks behind them, a menu entry before a sentence, and padded menu entries.
    padded = "".join(f"This is sentence number {i} about the old river bank.{' ' * 13}\n" for i in range(12))
    text = f"{padded}Home{' ' * 30}is where the quiet people of the river live.\n  Back   to top {'.' * 40}\nHe said so (\"now.\")   \n"
    row = clean_lines(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.clean_text == text.replace(f"  Back   to top {'.' * 40}\n", "") and row.left > 0.9


def test_the_pipeline_runs_from_documents_to_sequences(spark, scratch):
    # Made-up documents; the extra columns bear names that the steps use themselves.
    draw = random.Random(6)
    words = {"en": "the of and house river walking thing there old".split(), "de": "der und ich schule straße nicht haben über alt".split()}
    make = lambda lang, n=120: " ".join(f"{draw.choice(words[lang])}{draw.choice(['', 'en', 'ing'])}" for _ in range(n)).capitalize() + "."
    rows = [(i, make(lang), lang) for i, lang in enumerate(["en", "de"] * 30)]
    copied = rows[0][1].replace(" of", " off", 1)
    rows += [(100, copied, "en"), (101, f"{make('en')}\nHome", "en"), (102, None, "en"), (103, "", None), (104, "zq xj " * 300, None), (105, "Short.", "en")]
    schema = "doc_id long, text string, lang string, n_chars long, score int, rejected int, kept int, n_words int, component string"
    spark.createDataFrame([(i, t, lang, len(t or ""), 1, 2, 3, 4, None) for i, t, lang in rows], schema).write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, step in corpus_pipeline.STAGES[:-1]:
        docs = step(spark, docs, scratch)
        assert docs.schema.simpleString() == spark.read.parquet(f"{scratch}/documents.parquet").schema.simpleString()
    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert {p.doc_id for p in pieces} == {*range(60), 101}
    assert all(len(p.ids) == p.length for p in pieces)


def test_training_sequences_hold_their_tokens(spark, docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = corpus_pipeline.packed(spark, docs.where("doc_id = 5"), "").orderBy("start").collect()
    assert [x for p in pieces for x in p.ids] == [*tokenizer.encode(TEXTS[5], add_special_tokens=False).ids, 1]


def test_packing_holds_every_id_once(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    pieces = pack_documents(docs.repartition(2), path, window=64, with_ids=True).collect()
    for i, text in enumerate(TEXTS):
        if i == 1:
            continue
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = [x for p in own for x in p.ids]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert {p.doc_tokens for p in own} == {len(ids)}
        for p in own:
            assert p.length == len(p.ids) and p.ids == ids[p.start : p.start + p.length]
            assert p.ids_crc32 == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in p.ids))
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 64
    padding = sum(64 - n for n in ends.values() if n & (n - 1))
    assert padding < 0.2 * sum(ends.values())


def test_pieces_equal_the_library_and_span_the_text(docs):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    processor = SentencePieceProcessor(model_file=path)
    for row in encode_pieces(docs, path).where(F.col("doc_id").isNotNull()).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.ids == processor.encode(text)
        assert row.decoded == processor.decode(row.ids)
        raw = text.encode()
        assert b"".join(raw[a:b] for a, b in zip(row.begins, row.ends, strict=True)) == raw


@pytest.mark.parametrize("squeeze", [False, True])
def test_character_map_normalises_like_the_library(squeeze):
    from sentencepiece import SentencePieceNormalizer, sentencepiece_model_pb2

    library = SentencePieceNormalizer(rule_name="nmt_nfkc", add_dummy_prefix=True, escape_whitespaces=True, remove_extra_whitespaces=squeeze)
    rules = sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec
    own = CharacterMap(rules.precompiled_charsmap, True, squeeze, True)
    for text in ["ａｂｃ ㌔ x", "ｶﾞ ﬁ  fi ", "  é  Å　½", "plain", "日本語 ㈱"]:
        normalised, origin = own.normalise(text.encode())
        assert normalised.decode() == library.normalize(text)
        assert len(origin) == len(normalised) + 1 and origin == sorted(origin)


def test_empty_tables_give_no_rows(docs):
    path = os.environ["TOKENIZER_DIR"]
    none = docs.limit(0)
    assert clean_lines(none).count() == pack_documents(none, f"{path}/byte_bpe_50k.json").count() == encode_pieces(none, f"{path}/piece_bpe_32k.model").count() == 0
