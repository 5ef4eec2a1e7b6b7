"""Deduplication operators against brute force, on small texts made up for the tests."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from corpus_pipeline import without_near_copies
from screenlake.llm import repeated_bytes
from screenlake.llm.jaccard_join import Sets, likely, rare_links, similar_groups, texts_of
from screenlake.llm.phrase_dedup import remove_repeated_phrases
from screenlake.llm.repeated_bytes import remove_repeated_bytes, slices
from screenlake.llm.suffix_arrays import permuted_common_prefixes, suffix_array

SCHEMA = "doc_id long, text string, block string, id string"


def corpus():
    """Random texts with copies, edited copies, shared passages, and odd rows: null, empty, one word, one word repeated."""
    rng = random.Random(5)
    words = [f"w{k}é" if k % 7 == 0 else f"W{k}" for k in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(40)]
    passage = " ".join(rng.choices(words, k=30))
    texts += [texts[3], texts[3], texts[5] + " " + passage, passage + "\n\t" + texts[7]]
    texts += [" ".join("x" if k == 50 else w for k, w in enumerate(t.split())) for t in texts[8:20]]
    texts += [None, "", "   ", "one", "one", "again " * 60, "again " * 45]
    return [(k, text, "clash", "clash") for k, text in enumerate(texts)]


def test_repeated_phrases_match_brute_force(spark):
    rows, first, expected = corpus(), {}, {}
    split = {k: re.findall(r"[^\x20\x09-\x0D]+", text or "") for k, text, *_ in rows}
    for k, words in split.items():
        for at in range(len(words) - 12):
            first.setdefault(tuple(words[at : at + 13]), k)
    for k, words in split.items():
        gone = set()
        for at in range(len(words) - 12):
            if first[tuple(words[at : at + 13])] < k:
                gone.update(range(at, at + 13))
        expected[k] = (" ".join(w for at, w in enumerate(words) if at not in gone), len(words), len(gone))
    for block_bytes in (1 << 20, 2000):
        found = remove_repeated_phrases(spark.createDataFrame(rows, SCHEMA), block_bytes=block_bytes, shard_words=50).collect()
        assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in found} == expected


def test_repeated_bytes_match_brute_force(spark):
    rows, length = corpus(), 100
    data = {k: (text or "").encode() for k, text, *_ in rows}
    counts = {}
    for text in data.values():
        for at in range(len(text) - length + 1):
            counts[text[at : at + length]] = counts.get(text[at : at + length], 0) + 1
    expected = {}
    for k, text in data.items():
        gone = bytearray(len(text))
        for at in range(len(text) - length + 1):
            if counts[text[at : at + length]] > 1:
                gone[at : at + length] = b"\1" * length
        expected[k] = (bytes(c for c, out in zip(text, gone) if not out), len(text), sum(gone), len(re.findall(b"\1+", gone)))
    for block_bytes in (1 << 20, 2000):
        found = remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA), length=length, block_bytes=block_bytes).collect()
        assert {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in found} == expected


def test_a_common_line_between_other_texts_makes_no_large_suffix_array(spark, monkeypatch):
    rng = random.Random(8)
    letters = lambda size: "".join(rng.choices("abcdefghij ", k=size))
    line = letters(300)
    texts = [letters(250) + line + letters(250) for _ in range(400)]
    texts += [letters(90) + texts[7][200:620] + letters(90), letters(90) + texts[9][140:560] + letters(90)]

    def small_only(text):
        assert len(text) < 60_000
        return suffix_array(text)

    monkeypatch.setattr(repeated_bytes, "suffix_array", small_only)
    seen, expected = {}, {}
    for text in texts:
        for at in range(len(text) - 399):
            seen[text[at : at + 400]] = seen.get(text[at : at + 400], 0) + 1
    for k, text in enumerate(texts):
        gone = {x for at in range(len(text) - 399) if seen[text[at : at + 400]] > 1 for x in range(at, at + 400)}
        expected[k] = len(gone)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for block_bytes in (1 << 20, 40_000):
        found = remove_repeated_bytes(docs, block_bytes=block_bytes).collect()
        assert {r.doc_id: r.n_removed for r in found} == expected and sum(expected.values()) >= 4 * 420


def test_long_rows_are_cut_alike_wherever_they_stand():
    alone = [(a, b) for a, b in slices(np.array([0, 95]), 30, 4)]
    behind = [(a - 7, b - 7) for a, b in slices(np.array([0, 7, 102]), 30, 4)]
    assert [x for x in behind if x[0] >= 0] == alone


@pytest.mark.parametrize("shingle, percent, limit", [(3, 90, 2000), (5, 80, 4)])
def test_groups_match_brute_force(spark, shingle, percent, limit):
    rows = corpus()
    sets, group = {}, {}
    for k, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[k] = {tuple(words[at : at + shingle]) for at in range(max(1, len(words) - shingle + 1))} if words else set()
        group[k] = k
    for _ in range(6):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = similar_groups(spark.createDataFrame(rows, SCHEMA), shingle=shingle, similarity=percent / 100, region_limit=limit, pivots=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(sets[k]), group[k]) for k in sets}


def test_rare_shingles_tie_no_chain_of_unlike_texts(spark):
    """Each text shares half its words with the one before and half with the next; one has a near copy."""
    halves = [" ".join(f"w{k}_{j}" for j in range(60)) for k in range(31)]
    texts = [f"{a} {b}" for a, b in zip(halves, halves[1:])]
    texts.append(texts[9] + " end")
    sets = Sets(pa.array(texts), 5)
    sketches = spark.createDataFrame(list(zip(range(31), sets.sizes.tolist(), map(bytearray, sets.sketches()))), "node long, n_shingles long, sketch binary")
    links = rare_links(spark.createDataFrame(list(enumerate(texts)), "node long, text string"), 5, 0.8)
    assert {tuple(sorted(link)) for link in likely(links, sketches, 0.8).collect() if link.a != link.b} == {(9, 30)}


def test_only_texts_that_may_be_alike_are_moved(spark):
    texts = [f"a{k} b{k} c{k} d{k}" for k in range(500)] + [None, ""]
    nodes = Sets(pa.array(texts), 3).nodes().tolist()
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    for chosen, most, passed in ((range(0, 500, 50), 1 << 26, 40), (range(0, 500, 2), 128, 502), ([], 1 << 26, 0)):
        wanted = spark.createDataFrame([(nodes[k],) for k in chosen], "node long")
        found = {r.id: (r.node, r.text) for r in texts_of(docs, wanted, 3, most).collect()}
        assert {k: (nodes[k], texts[k]) for k in chosen}.items() <= found.items() and len(found) <= passed


def test_rows_that_share_an_id_or_have_none_are_grouped_by_text(spark):
    words = [f"w{k}" for k in range(400)]
    long, other, third = " ".join(words[:100]), " ".join(words[100:200]), " ".join(words[200:300])
    rows = [(7, long), (7, other), (7, other), (8, long + " x"), (9, other + " x"), (None, third), (None, third + " x"), (None, third), (3, third + " x y"), (5, ""), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = similar_groups(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [(0, 3)] * 3 + [(3, 3), (5, 5), (5, 5), (7, 7), (7, 7), (7, 7), (8, 7), (9, 7)]
    kept = without_near_copies(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text) for r in kept) == sorted([(3, third + " x y"), (5, ""), (5, ""), (7, long), (7, other)])


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_phrases(empty).count() == remove_repeated_bytes(empty).count() == similar_groups(empty).count() == 0


def test_suffix_arrays_match_sorting():
    rng = np.random.default_rng(3)
    for _ in range(100):
        text = np.tile(rng.integers(0, rng.integers(1, 5), rng.integers(0, 40)), 2)
        letters, order = text.tolist(), suffix_array(text)
        assert order.tolist() == sorted(range(len(letters)), key=lambda at: letters[at:])
        before, shared = permuted_common_prefixes(text, order)
        for one, two in zip(order[:-1].tolist(), order[1:].tolist()):
            size = next((k for k, (a, b) in enumerate(zip(letters[one:], letters[two:])) if a != b), min(len(letters) - one, len(letters) - two))
            assert (before[two], shared[two]) == (one, size)
