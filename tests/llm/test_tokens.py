"""Byte-level encoding and token alignment against the tokenizers' own libraries, on texts made up for the tests."""

import base64
import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken

from screenlake.llm import byte_pairs
from screenlake.llm.alignment import Aligner, alignments, tree_sum
from screenlake.llm.perfect_hash import PerfectHash

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [None, "", " ", "a  ", " \n\n x", "<|endoftext|> and </s>", "▁ is a piece's space", "nul \0 and \x1c", "tab\tcr\r\nend", "x" * 3000, "ab" * 2000,
       "中文没有空格。" * 20, "it's 12345 o'clock!!!", "՘ \U00011de0 are new characters", "é 🎉🎉"]


@pytest.fixture(scope="module")
def files():
    return {name: os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model")}


def made_up_texts(tokens, count):
    """Random characters, and random tokens put together in ways that no text has."""
    rng = random.Random(7)
    parts = [token.decode("utf-8", "ignore") for token in tokens]
    return (["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(count)]
            + ["".join(rng.choices("aaabehinst \n\té1'.", k=rng.randint(1, 40))) for _ in range(count)])


def test_encoding_equals_merging_by_rank(files):
    own = byte_pairs.BytePairs(files["byte_bpe_50k.tiktoken"], keep=2000)
    direct = tiktoken.Encoding("direct", pat_str=PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    for text in made_up_texts(own.ranks, 4000) + [text or "" for text in ODD]:
        ids = own.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == direct.encode_ordinary(text)
        assert byte_pairs.joined(ids, own.tokens) == text.encode()


def test_tokens_of_a_table_round_trip(spark, files):
    ranks = files["byte_bpe_50k.tiktoken"]
    docs = spark.createDataFrame([(k // 2, text, "clash") for k, text in enumerate(ODD)], "doc_id int, text string, tokens string")
    got = byte_pairs.encoded(docs, ranks, with_bytes=True).withColumn("again", byte_pairs.decoded("tokens", ranks)).collect()
    assert all(r.bytes == r.again for r in got)
    assert Counter((r.doc_id, bytes(r.bytes)) for r in got) == Counter((k // 2, (text or "").encode()) for k, text in enumerate(ODD))
    assert byte_pairs.encoded(docs.where("false"), ranks).collect() == []


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.random.default_rng(1).integers(0, 2**63, 5000, dtype=np.uint64)
    numbers = PerfectHash(keys)
    assert sorted(numbers.numbers(keys).tolist()) == list(range(len(set(keys.tolist()))))
    assert (numbers.numbers(keys + np.uint64(1)) == np.where(np.isin(keys + np.uint64(1), keys), 0, -1)).all()
    assert len(PerfectHash(keys[:0])) == 0 and PerfectHash(keys[:0]).numbers(keys[:2]).tolist() == [-1, -1]


def test_tree_sum_adds_every_part(spark):
    parts = [(part, np.array([part, 1], np.int64).tobytes()) for part in range(0, 41, 2)]
    assert tree_sum(spark.createDataFrame(parts, "part long, counts binary"), 2, fan=3).tolist() == [420, 21]


def direct_alignment(aligner, text):
    """Tokens of the whole text, and its groups, by walking over the places where both tokenizers end a token."""
    first = aligner.first.encode(" " + (text or ""), add_special_tokens=False).ids
    second = aligner.second.encode(text or "")
    ends = [np.cumsum([len(known[x]) for x in ids]).tolist() for known, ids in ((aligner.first_bytes, first), (aligner.second_bytes, second))]
    spelled = {b"".join(known[x] for x in ids) for known, ids in ((aligner.first_bytes, first), (aligner.second_bytes, second))}
    if not text or spelled != {b" " + text.encode()}:
        return [], [], []
    groups, a, b = [], 0, 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        i, j = ends[0].index(end) + 1, ends[1].index(end) + 1
        groups.append((first[a:i], second[b:j]))
        a, b = i, j
    return first, second, groups


def test_alignment_matches_brute_force(spark, files):
    paths = files["byte_bpe_50k.json"], files["piece_bpe_32k.model"]
    aligner = Aligner(*paths)
    texts = made_up_texts(aligner.first_bytes, 150) + ODD + ["again and again"] * 3
    docs = spark.createDataFrame([(k, text, "clash") for k, text in enumerate(texts)], "doc_id int, text string, groups string").repartition(5)
    direct = [direct_alignment(aligner, text) for text in texts]
    counts = Counter((a[-1], b[-1]) for *_, groups in direct for a, b in groups)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    got = {r.doc_id: tuple(r)[1:] for r in alignments(docs, *paths).collect()}
    for k, (first, second, groups) in enumerate(direct):
        links = [(a[-1], b[-1]) for a, b in groups]
        spelled = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        assert got[k] == (len(first), len(second), len(links), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), spelled)
    assert alignments(docs.where("false"), *paths).collect() == []
