"""Duplicate search, classification, archives, products and the language model against brute force.

All texts and pages are made up for the tests.
"""

import glob
import hashlib
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from marketlens.llm import language_model
from marketlens.llm import top_products as products
from marketlens.llm.language_id import fit_languages, identify_languages
from marketlens.llm.language_model import score_texts
from marketlens.llm.licence_scan import scan_licences
from marketlens.llm.licence_templates import NOTICES
from marketlens.llm.line_dedup import _band_keys, _dealt, _meeting_keys, _nodes, drop_lines, removed_lines
from marketlens.llm.near_dedup import WIDTH, _fetch_sets, near_duplicates, sketch_documents
from marketlens.llm.near_links import link_similar
from marketlens.llm.staging import Stage
from marketlens.llm.top_products import top_products
from marketlens.llm.web_archives import archive_records, find_records, read_bundles, write_bundles
from marketlens.session import checkpoint_dir


def _groups(ids, linked):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return root


def _near_texts():
    draw = random.Random(5)
    texts = [None, "", "one two", "One two", "one"]
    for _ in range(12):
        words = [f"w{draw.randrange(5000)}" for _ in range(120)]
        for edits in (0, 0, 1, 3, 4, 9):
            copy = list(words)
            for _ in range(edits):
                copy[draw.randrange(120)] = f"x{draw.randrange(9999)}"
            texts.append(" ".join(copy))
    return texts


def test_near_duplicates_equal_all_pairs(spark):
    texts = _near_texts()
    sets = [{tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if (w := (t or "").lower().split()) else set() for t in texts]
    links = [(a, b) for a in range(len(texts)) for b in range(a) if sets[a] and sets[b] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])]
    root = _groups(range(len(texts)), links)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_shingles int")
    rows = {r.doc_id: r for r in near_duplicates(spark, docs, shingle=4).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in rows.items()} == {i: (len(sets[i]), root[i], root[i] == i) for i in root}


def test_links_grow_with_a_group_not_with_its_square(spark):
    # Made-up near copies: each has its own edits, so many are similar to others but not to one centre.
    draw = random.Random(7)
    words = [f"w{i}" for i in range(150)]
    texts = [" ".join(f"x{draw.randrange(99)}" if draw.random() < 0.025 else w for w in words) for _ in range(300)]
    sets = [{tuple(w[i : i + 4]) for i in range(len(w) - 3)} for w in (t.split() for t in texts)]
    links = [(a, b) for a in range(300) for b in range(a) if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])]
    root = _groups(range(300), links)
    rows = {}
    stage = Stage(spark, "test-links")

    def stored(frame, name):
        rows[name] = rows.get(name, 0) + frame.count()
        return Stage.table(stage, frame, name)

    stage.table = stored
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sketched = sketch_documents(docs, "doc_id", "text", 4)
    bands = sketched.selectExpr("explode(bands) as key", "id")
    found = link_similar(bands, lambda ids: _fetch_sets(docs, "doc_id", "text", 4, ids), stage, WIDTH)
    component = {r.id: r.component for r in found.collect()}
    assert {i: component.get(i, i) for i in root} == root
    assert rows["further-links"] < 300 and len(links) > 3000


def test_near_lines_go_and_the_first_stays(spark):
    line = "The quick brown fox jumps over the lazy dog near the old river bank every single morning"
    docs = spark.createDataFrame([(1, f"{line}\nshort"), (2, f"{line}!\nshort\nSomething else that is long enough to be compared with others"), (3, line), (4, None)], "doc_id long, text string")
    removed = removed_lines(spark, docs)
    assert sorted(map(tuple, removed.collect())) == [(2, 0, 1, 0), (2, 1, 1, 1), (3, 0, 1, 0)]
    left = {r.doc_id: r.text for r in drop_lines(docs, removed).collect()}
    assert left == {1: f"{line}\nshort", 2: "Something else that is long enough to be compared with others", 4: None}


def test_lines_are_compared_under_short_ids(spark):
    classes = spark.createDataFrame([(-(1 << 62), "short", 0), (1 << 62, "long " * 60, 1), (7, "middle " * 30, 2)], "line long, body string, number long")
    assert sorted((r.line, r.id, r.shingle) for r in _nodes(classes).collect()) == [(-(1 << 62), 0, 4), (7, 4, 4), (7, 5, 8), (1 << 62, 3, 8)]


def test_only_shared_band_keys_become_rows(spark):
    line = "the quick brown fox jumps over the lazy dog near the old river bank every single morning"
    nodes = spark.createDataFrame([(0, 4, line), (2, 4, f"{line}!"), (4, 4, "nothing that any of the others would have in common with it")], "id long, shingle int, body string")
    ids = {}
    for row in _band_keys(nodes, 3).collect():
        ids.setdefault(row.key, []).append(row.id)
    assert ids and all(sorted(x) == [0, 2] for x in ids.values())


def test_band_keys_meet_across_packs():
    draw = np.random.default_rng(6)
    keys, ids = draw.choice(draw.integers(0, 1 << 64, 3000, np.uint64), 4000), np.arange(4000)
    packs = pa.Table.from_batches([_dealt(keys[i : i + 1000], ids[i : i + 1000], 5) for i in range(0, 4000, 1000)]).sort_by("bucket")
    values, counts = np.unique(keys, return_counts=True)
    wanted = sorted(ids[np.isin(keys, values[counts > 1])].tolist())
    for size in (1, 7, 1000):
        found = pa.Table.from_batches(_meeting_keys(iter(packs.to_batches(max_chunksize=size)), 5))
        assert sorted(found.column("id").to_pylist()) == wanted
        assert (keys[found.column("id").to_numpy()].view(np.int64) == found.column("key").to_numpy()).all()


def test_equal_lines_of_any_length_go(spark):
    docs = spark.createDataFrame([(1, "a\n\nHome page\nab"), (2, "home page \n\nA\nabc\n \t"), (3, "日\nb"), (4, "日\n\t")], "doc_id long, text string")
    assert sorted(map(tuple, removed_lines(spark, docs).collect())) == [(2, 0, 1, 2), (2, 2, 1, 0), (4, 0, 3, 0)]


def test_lines_with_one_changed_character_go(spark):
    draw = random.Random(4)
    make = lambda size: "".join(draw.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(size - 2)).join("<>")
    lines = [make(size) for size in (40, 45, 50, 60, 77, 120, 191, 200, 255, 256, 300, 900) for _ in range(5)]
    changed = [f"{line[: len(line) // 2]}#{line[len(line) // 2 + 1 :]}" for line in lines]
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(changed))], "doc_id long, text string")
    assert sorted(map(tuple, removed_lines(spark, docs).collect())) == [(2, i, 1, i) for i in range(len(lines))]


def test_languages_of_held_out_texts(spark):
    draw = random.Random(3)
    words = {"en": "the of and house river walking thing there".split(), "de": "der und ich schule straße nicht haben über".split()}
    make = lambda lang: " ".join(draw.choice(words[lang]) for _ in range(60))
    model = fit_languages(spark.createDataFrame([(make(lang), lang) for lang in words for _ in range(20)] + [(None, "en"), ("text", None)], "text string, lang string"))
    tests = [(i, make(("en", "de")[i % 2])) for i in range(10)] + [(10, None), (11, "12 34 ..."), (12, "zq " * 300)]
    rows = {r.doc_id: r for r in identify_languages(spark.createDataFrame(tests, "doc_id long, text string"), model).collect()}
    assert all(rows[i].lang_pred == ("en", "de")[i % 2] and not rows[i].rejected for i in range(10))
    assert rows[10].lang_pred == rows[11].lang_pred == "und" and rows[12].rejected


def test_licences_named_and_quoted(spark):
    texts = {1: "Under the MIT License, or (GNU General Public License) v2", 2: "Header\n" + NOTICES["bsd"].replace("binary forms", "compiled forms"), 3: None, 4: "cc  by cc-by", 5: "the software and the license"}
    rows = {r.doc_id: r for r in scan_licences(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert (rows[1].n_base, rows[1].first_word, rows[1].last_word, rows[1].base_labels) == (2, 2, 5, "gpl,mit")
    assert rows[2].labels == "bsd" and rows[2].base_labels == "" and 0.8 < rows[2].score < 1
    assert (rows[3].n_words, rows[3].labels, rows[3].first_word) == (0, "", None)
    assert rows[4].n_base == 2 and rows[5].labels == ""


def test_each_notice_is_told_from_the_others(spark):
    texts = spark.createDataFrame([(label, f"// Some file\n{text}\ncode()") for label, text in NOTICES.items()], "doc_id string, text string")
    assert {r.doc_id: [s.label for s in r.spans] for r in scan_licences(texts).collect()} == {label: [label] for label in NOTICES}


def test_archives_round_trip(spark):
    pages = [(1, "http://a b", "x" * 1500), (2, None, "x" * 1500), (3, "u", None), (4, "u", "é" * 10), (5, "u", "é" * 10), (6, "u", "y\r\n\r\n" * 400)]
    stage = Stage(spark, "test-archives")
    index = stage.table(write_bundles(archive_records(spark.createDataFrame(pages, "page_id long, url string, html string")), stage.path("bundles")), "index")
    rows = {r.record: r for r in read_bundles(index, stage.path("bundles")).collect()}
    for page, _, html in pages:
        row, payload = rows[f"urn:page:{page}"], (html or "").encode()
        assert row.digest == hashlib.sha1(payload).hexdigest() and row.payload_bytes == len(payload)
        assert (row.type, row.refers_to) == (("revisit", "urn:page:2") if page == 1 else ("response", None))
        assert row.payload is None if page == 1 else bytes(row.payload) == payload
    wanted = spark.createDataFrame([("urn:page:4",), ("urn:page:9",)], "record string")
    assert [r.record for r in find_records(index, stage.path("bundles"), wanted).collect()] == ["urn:page:4"]


@pytest.mark.parametrize("spread", [1, 40])
def test_top_products_equal_all_products(spark, spread):
    draw = random.Random(spread)
    rows = [(i, [draw.randrange(-99, 99) * draw.randrange(1, spread + 1) for _ in range(6)]) for i in range(300)] + [(300, [5] * 6), (301, [5] * 6), (302, None), (303, [])]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    found = {(r.query_id, r["rank"], r.id, r.score) for r in top_products(spark, table, table.where("id % 20 = 0"), k=5).collect()}
    expected = set()
    for q, v in rows[:301:20]:
        scores = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), i) for i, w in rows if w and i != q)[:5]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)}
    assert found == expected


def test_queries_keep_only_their_best_partners_of_each_tile(spark, monkeypatch):
    for name, value in {"BUCKET": 8, "QUERIES": 4, "TILES": 3, "TILE_BUCKETS": 20, "TILE_QUERIES": 2}.items():
        monkeypatch.setattr(products, name, value)
    candidates, tiles = [], products._best_in_tiles
    monkeypatch.setattr(products, "_best_in_tiles", lambda *args: candidates.append(tiles(*args)) or candidates[-1])
    draw = random.Random(3)
    vectors = {i: [draw.randrange(-99, 99) for _ in range(6)] for i in range(400)}
    table = spark.createDataFrame(list(vectors.items()), "id long, vector array<long>")
    found = top_products(spark, table, table.where("id % 20 = 0"), k=2).where("rank = 2").collect()
    score = lambda q, i: sum(a * b for a, b in zip(vectors[q], vectors[i], strict=True))
    assert {r.query_id: (-r.score, r.id) for r in found} == {q: sorted((-score(q, i), i) for i in vectors if i != q)[1] for q in range(0, 400, 20)}
    assert candidates[-1].groupBy("query_id").count().where("count > 2 * 3").count() == 0


def test_language_model_keeps_no_tables_of_its_sweeps(spark):
    tables = lambda: set(glob.glob(f"{checkpoint_dir(spark).removeprefix('file:')}/runs/language-model*/*"))
    before = tables()
    docs = spark.createDataFrame([(1, "a b a b", False), (2, "b c", True)], "doc_id long, text string, held_out boolean")
    assert score_texts(spark, docs).count() == 2
    assert sorted(path.split("/")[-1].lstrip("0123456789-") for path in tables() - before) == ["blocks", "restaurants-of-blocks"]


def test_language_model_counts_and_prefers_known_phrases(spark):
    texts = [(i, "the cat sat on the mat", False) for i in range(30)] + [(50, None, False), (98, "mat the on sat cat the", True), (99, "The cat sat on the mat", True), (100, "unseen words", True)]
    rows = {r.doc_id: r for r in score_texts(spark, spark.createDataFrame(texts, "doc_id long, text string, held_out boolean")).collect()}
    tokens, words = 30 * 7 + 1, 6
    count = {"the": 60, "": 31} | dict.fromkeys(("cat", "sat", "on", "mat"), 30)
    base = sum(math.log10((count.get(w, 0) + 1) / (tokens + words + 1)) for w in [*re.split(" ", "the cat sat on the mat"), ""])
    assert rows[99].base_score == pytest.approx(base) and rows[99].train_tokens == tokens
    assert (rows[100].n_tokens, rows[100].n_known, rows[50].n_tokens) == (3, 1, 1)
    assert rows[99].score > rows[98].score


def test_words_that_occur_once_take_no_part_in_sweeps(spark, monkeypatch):
    seated, seat_pairs = [], language_model._seat_pairs

    def spy(repeated, restaurants, totals, seed):
        seated.append((sorted(r["count"] for r in restaurants.collect()), totals.ordered, totals.parent_tables >= 4))
        return seat_pairs(repeated, restaurants, totals, seed)

    monkeypatch.setattr(language_model, "_seat_pairs", spy)
    # "a" and the end occur twice, "b" and "c" once; their five pairs have a table or more.
    texts = [(1, "a b", False), (1, "a c", False), (2, None, True), (None, "b d", True)]
    rows = score_texts(spark, spark.createDataFrame(texts, "doc_id long, text string, held_out boolean")).collect()
    assert [counts for counts, _, _ in seated] == [[2, 2]] * language_model.SWEEPS
    assert all(ordered >= 5 and parent for _, ordered, parent in seated)
    assert sorted((r.n_tokens, r.n_known) for r in rows) == [(1, 1), (3, 2), (3, 3), (3, 3)]


def test_rare_previous_words_have_a_restaurant_of_their_own(spark):
    # Made-up phrases: 200 previous words, all equally common, each with one follower of its own.
    texts = [(i, " ".join(f"a{i % 200} b{i % 200}" for _ in range(3)), False) for i in range(800)]
    tests = [(1000 + i, f"a{i} b{i}", True) for i in range(200)] + [(2000 + i, f"a{i} b{(i + 1) % 200}", True) for i in range(200)]
    rows = {r.doc_id: r.score for r in score_texts(spark, spark.createDataFrame(texts + tests, "doc_id long, text string, held_out boolean")).collect()}
    assert all(rows[1000 + i] > rows[2000 + i] + 1.5 for i in range(200))


def test_blocks_count_their_pairs_of_words_together(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_TOKENS", 1)
    texts = spark.createDataFrame([(1, False, "a b c"), (2, False, "a b d"), (3, True, "a b c d"), (4, False, "a b c")], "doc long, held_out boolean, body string")
    blocks = language_model._with_totals(language_model._blocks(texts.repartition(4, "doc"))).localCheckpoint()
    repeated = [r.customers for r in language_model._repeated_pairs(blocks).collect()]
    # The pairs with d occur once in training texts.
    assert blocks.count() > 1 and sorted(repeated) == [2, 2, 3, 3]
    assert language_model._first_restaurants(blocks).groupBy().sum("count", "tables", "ordered").first()[:] == (12, 6, 6)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, held_out boolean")
    assert near_duplicates(spark, docs).count() == removed_lines(spark, docs).count() == score_texts(spark, docs).count() == scan_licences(docs).count() == 0
    assert identify_languages(docs, fit_languages(docs)).count() == 0
    vectors = spark.createDataFrame([], "id long, vector array<long>")
    assert top_products(spark, vectors, vectors).count() == 0
