"""Runs of repeated phrases against brute force, on word sequences made up for the tests."""

import random

import numpy as np

from screenlake.llm.periodic_runs import collapse_runs, runs
from screenlake.llm.suffix_trees import Extensions, SuffixTree


def brute_force(words):
    """Every run by trying all periods at all places."""
    found = set()
    for period in range(1, len(words) // 4 + 1):
        same = [words[k] == words[k + period] for k in range(len(words) - period)] + [False]
        begin = 0
        for at, alike in enumerate(same):
            if not alike:
                length = at - begin + period
                smaller = any(words[begin : begin + length - p] == words[begin + p : begin + length] for p in range(1, period))
                if length >= max(6, 4 * period) and not smaller:
                    found.add((begin, length, period))
                begin = at + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def stuttering_words(rng, limit):
    words = []
    while len(words) < limit:
        words += [rng.randint(1, 3) for _ in range(rng.randint(1, 4))] * rng.randint(1, 6)
    return words


def test_runs_match_brute_force():
    rng = random.Random(3)
    for _ in range(500):
        words = stuttering_words(rng, rng.randint(1, 60))
        assert [tuple(run) for run in runs(np.array(words)).tolist()] == brute_force(words)


def test_common_extensions_match_brute_force():
    rng = random.Random(4)
    text = np.array(stuttering_words(rng, 80))
    for descending in (False, True):
        order, shared = SuffixTree(text).tour(descending)
        reach = Extensions(order, shared)
        sign = -1 if descending else 1
        # The end mark 0 comes first in both orders.
        keys = [[sign * x for x in text[k:].tolist()] + [-9] for k in range(len(text) + 1)]
        assert order.tolist() == sorted(range(len(text) + 1), key=lambda k: keys[k])
        for a, b in (rng.sample(range(len(text) + 1), 2) for _ in range(300)):
            want = next(k for k in range(len(text)) if text[a + k : a + k + 1].tolist() != text[b + k : b + k + 1].tolist() or max(a, b) + k == len(text))
            assert reach.common(np.array([a]), np.array([b])).tolist() == [want]


def test_texts_lose_repeats_but_keep_one_period(spark):
    rng = random.Random(5)
    texts = [" \t".join(f"w{x}é" for x in stuttering_words(rng, rng.randint(1, 80))) for _ in range(60)]
    texts += [None, "", " \n ", "one", "again " * 3000, "a b " * 3 + "a", "a b " * 4, "no no no no no no\x0bno yes", texts[0]]
    rows = [(None if k == 3 else k // 2, text, "clash", "clash") for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs string, length string")
    expected = []
    for id_, text, *_ in rows:
        words = (text or "").encode().split()
        own = brute_force(words) if len(words) < 1000 else [(0, 3000, 1)]
        gone = {k for start, length, period in own for k in range(start + period, start + length)}
        expected.append((id_, b" ".join(w for k, w in enumerate(words) if k not in gone).decode(), own))
    got = [(r.doc_id, r.text, [tuple(run) for run in r.runs]) for r in collapse_runs(docs).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert collapse_runs(docs.where("false")).collect() == []
