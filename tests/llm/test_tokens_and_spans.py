"""Token alignment, fill-in-the-middle texts and toxicity against plain Python on small built texts."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from marketlens.llm.fill_middle import CharacterIndex, move_middles, restored_text
from marketlens.llm.token_alignment import align_tokens, merge_tokens, rate_links
from marketlens.llm.toxicity import fit_toxicity, marginals, score_toxicity

#: Texts made up for the tests, odd ones included.
TEXTS = [
    None, "", " ", "one", "  two  blanks ", "it's a tést.\nNext\tline 12345!", "日本語 テスト　🎉 x", "has <S> inside", "▁ is a blank to one side", "<|endoftext|> </s> <0x41>",
    "x" * 3000, "same words again, same words again", "same words again, same words again", "é" * 700, " ".join(f"word{i} ñandú" for i in range(900)), "\x00 \x85 \xa0 end",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "other", 1) for i, text in enumerate(TEXTS)] + [(3, "one", "again", 2), (None, "no name here", "x", 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, form string, score int")


def _tokenizers():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    return (f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"), a, SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")


def _alignment(text, a, b):
    """Groups of ids and linked id pairs of one text, from byte offsets alone."""
    if not text:
        return [], []
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(sorted(set(range(256)) - set(plain)))}
    spelt = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    sides = [[(i, bytes(byte_of[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids], [(i, spelt(i)) for i in b.encode(text)]]
    if any(b"".join(t for _, t in side) != (" " + text).encode() for side in sides):
        return [], []
    ends = [np.cumsum([len(t) for _, t in side]).tolist() for side in sides]
    common = sorted(set(ends[0]) & set(ends[1]))
    groups = []
    for low, high in zip([0, *common], common):
        groups.append(tuple([i for (i, _), e in zip(side, own, strict=True) if low < e <= high] for side, own in zip(sides, ends, strict=True)))
    return groups, [(x, y) for left, right in groups for x in left for y in right]


def test_alignment_equals_byte_offsets(spark, docs):
    paths, a, b = _tokenizers()
    rows = docs.select("doc_id", "text").collect()
    expected = [_alignment(r.text, a, b) for r in rows]
    count = Counter(p for _, links in expected for p in set(links))
    highest = defaultdict(int)
    for (x, _), n in count.items():
        highest[x] = max(highest[x], n)
    want = []
    for row, (groups, links) in zip(rows, expected, strict=True):
        text = ";".join(",".join(map(str, g)) + "|" + ",".join(map(str, h)) for g, h in groups)
        sizes = sum(len(g) for g, _ in groups), sum(len(h) for _, h in groups), len(groups)
        want.append((row.doc_id, *sizes, text, len(links), sum(count[p] == highest[p[0]] for p in links), sum(count[p] for p in links)))
    got = [tuple(r) for r in rate_links(spark, align_tokens(docs.repartition(3), *paths)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_merging_links_all_pairs_of_a_group():
    generator = np.random.default_rng(5)
    for _ in range(50):
        length = int(generator.integers(1, 40))
        ends = [np.union1d(generator.integers(1, length + 1, generator.integers(0, 30)), [length]) for _ in range(2)]
        a, b, a_cuts, b_cuts = merge_tokens(*ends, np.array([0, len(ends[0])]), np.array([0, len(ends[1])]))
        common = np.intersect1d(*ends)
        group = [np.searchsorted(common, own) for own in ends]
        assert sorted(zip(a.tolist(), b.tolist(), strict=True)) == [(i, j) for i in range(len(ends[0])) for j in range(len(ends[1])) if group[0][i] == group[1][j]]
        assert ends[0][a_cuts - 1].tolist() == ends[1][b_cuts - 1].tolist() == common.tolist()


def _moved(id, text):
    """Form, lengths and output by string operations."""
    digest = hashlib.sha256(f"1:{'' if id is None else id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(text)
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", low, high - low, f"<S>{text[high:]}<P>{text[:low]}<M>{text[low:high]}"
    return n, "psm", low, high - low, f"<P>{text[:low]}<S>{text[high:]}<M>{text[low:high]}"


def test_middles_move_as_drawn_and_back(docs):
    moved = move_middles(docs)
    rows = moved.withColumn("restored", restored_text(moved["output"], moved["form"])).collect()
    texts = [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]
    assert [(r.doc_id, *r[1:6], r.restored) for r in rows] == [(id, *_moved(id, text), text) for id, text in texts]
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_positions_convert_both_ways():
    text = "aé日🎉" * 3 + "plain"
    index = CharacterIndex(np.frombuffer(text.encode(), np.uint8))
    points = np.arange(len(text) + 1)
    at = np.array([len(text[:i].encode()) for i in points])
    assert index.to_bytes(points).tolist() == at.tolist() and index.to_points(at).tolist() == points.tolist()


def test_marginals_equal_all_taggings():
    generator = np.random.default_rng(3)
    weights, moves, first = generator.normal(size=9) * 2, generator.normal(size=(2, 2)), np.array([0, 4, 4, 5, 9])
    likely, expected = marginals(weights, moves, first)
    total = np.zeros((2, 2))
    for low, high in zip(first[:-1], first[1:], strict=True):
        n = high - low
        tags = (np.arange(1 << n)[:, None] >> np.arange(n)) & 1
        score = np.exp(tags @ weights[low:high] + moves[tags[:, :-1], tags[:, 1:]].sum(1))
        score /= score.sum()
        assert np.allclose(score @ tags, likely[low:high])
        np.add.at(total, (tags[:, :-1], tags[:, 1:]), np.repeat(score[:, None], max(n - 1, 0), 1))
    assert np.allclose(total, expected)


def _labelled(spark, n=240):
    """Made-up sentences; those of toxic documents hold two invented insults."""
    generator = np.random.default_rng(11)
    words = [f"{a}{b}" for a in ("la", "mo", "ti", "re", "su") for b in ("ra", "nel", "dos", "vik", "pan", "lor")]
    rows = []
    for i in range(n):
        text = list(generator.choice(words, 40))
        if i % 4 == 0:
            text[5], text[20] = "zargbold", "Zargbolding,"
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_toxic_words_are_found_in_unseen_texts(spark):
    rows = _labelled(spark)
    model = fit_toxicity(rows.where("doc_id % 5 != 0").select("doc_id", "text"), rows.where("doc_id % 5 != 0").select("doc_id", "toxic"))
    for row in score_toxicity(rows, model).join(rows, "doc_id").where("doc_id % 5 = 0").collect():
        assert (row.score >= 0.5) == (row.toxic == 1)
        raw = row.text.encode()
        assert [raw[a:b] for a, b in zip(row.begins, row.ends, strict=True)] == ([b"zargbold", b"Zargbolding"] if row.toxic else [])


def test_odd_texts_have_a_toxicity(spark, docs):
    rows = _labelled(spark)
    scored = score_toxicity(docs, fit_toxicity(rows.drop("toxic"), rows.drop("text"))).collect()
    assert len(scored) == docs.count() and all(0 <= r.score < 0.5 and r.begins == [] for r in scored)
    for texts, labels, score in ((rows, rows.where("toxic = 0"), 0), (rows, rows.where("toxic = 1"), 1), (rows, rows.limit(0), 0), (rows.limit(0), rows, 0)):
        assert {round(r.score) for r in score_toxicity(docs, fit_toxicity(texts, labels)).collect()} == {score}


def test_no_rows_give_no_rows(spark, docs):
    paths = _tokenizers()[0]
    none = docs.limit(0)
    assert rate_links(spark, align_tokens(none, *paths)).count() == move_middles(none).count() == 0
