"""Cleaning, mixing and tokenizing operators, on small rows made up for the tests."""

import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from screenlake.llm import decontamination, fingerprints, hashing, mixing, pseudonyms, quotes, toxicity
from screenlake.llm.range_coder import decode, encode
from screenlake.llm.token_files import Encoder, read_token_files, write_token_files


def test_test_items_are_found_whole_or_by_window(spark):
    item = " ".join(f"q{k}" for k in range(20))
    items = spark.createDataFrame([(2, item), (1, "Short one!"), (3, None), (4, "?"), (2, item), (None, "nameless")], "item_id int, text string")
    texts = ["a " * 30 + item.upper() + " b", " ".join(item.split()[:12]), "the short, ONE and more", None, "", "nameless"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for item_bytes in (1 << 20, 20):
        found = decontamination.find_test_items(docs, items, item_bytes=item_bytes)
        got = [tuple(r) for r in found.select("doc_id", "overlap.n_words", decontamination.hit_words(), "overlap.items").orderBy("doc_id").collect()]
        assert got == [(0, 51, 20, ["2"]), (1, 12, 0, []), (2, 5, 2, ["1"]), (3, 0, 0, []), (4, 0, 0, []), (5, 1, 1, [])]
    assert [r.doc_id for r in decontamination.remove_test_items(docs, items).orderBy("doc_id").collect()] == [1, 3, 4]
    cut = decontamination.remove_test_items(docs, items, drop=False).where("doc_id = 2").first()
    assert cut.text == "the  and more"


def test_memory_freed_by_earlier_batches_goes_back_to_the_system():
    def resident():
        with open("/proc/self/statm") as sizes:
            return int(sizes.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") >> 20

    batch = pa.RecordBatch.from_pydict({"text": ["some words"]})
    earlier = [pa.array([bytes(1 << 20)]) for _ in range(256)]
    held = resident()
    del earlier
    assert len(list(hashing.portions(batch, "text"))) == 1
    assert resident() < held - 200


def test_range_coder_round_trips_and_notices_damage():
    rng = np.random.default_rng(1)
    for size, block, ids in ((1, 1, 1), (700, 64, 3), (700, 200, 49_000)):
        tokens = rng.integers(0, ids, size)
        assert (decode(*encode(tokens, block), size, block) == tokens).all()
    counts, blocks, checks = encode(tokens, 200)
    with pytest.raises(ValueError, match="block 1 is damaged"):
        decode(counts, blocks, [checks[0], checks[1] ^ 1, *checks[2:]], 700, 200)


def test_token_files_equal_direct_encoding(spark, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Hello, hello world. It's 2 o'clock...", None, "", "a\x1cb c é.é x.\n<|endoftext|> end", "ümlaut " * 50]
    docs = spark.createDataFrame([(9 - k, text) for k, text in enumerate(texts)], "doc_id int, text string")
    write_token_files(docs, f"{scratch}/tokens", path, end_id=2, words_apart=True, segment=20)
    start = 0
    for row, text in zip(read_token_files(spark, f"{scratch}/tokens").orderBy("doc_id").collect(), reversed(texts)):
        ids = [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, np.frombuffer(row.tokens, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_kept_words_have_the_ids_of_whole_texts():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    letters = "abcdeé"
    made_up = ["".join(letters[k // 6**n % 6] for n in range(4)) for k in range(1296)]
    odd = ["DON'T", "it's.", "a's's", "x<|endoftext|>,", "J\u030cab", "A1b2..", "a\u00a0b", "don'''", "\u0130I", "..", None, ""]
    texts = [f"{word} {word.upper()}!! {made_up[k // 2]}." for k, word in enumerate(made_up)] + odd
    encoder, direct = Encoder(path, words_apart=True, keep=500), Tokenizer.from_file(path)
    for at in range(0, len(texts), 100):
        some = texts[at : at + 100]
        found = encoder(pa.array(some, pa.string()))
        assert [part.tolist() for part in np.split(found.ids, found.bounds[1:-1])] == [direct.encode(text or "", add_special_tokens=False).ids for text in some]
        assert len(encoder.words) == len(set(encoder.words.to_pylist())) <= 500 + 4 * 100


def test_coding_a_segment_takes_little_memory():
    tokens = np.random.default_rng(1).integers(0, 3000, 1 << 20).astype(np.uint32)
    tracemalloc.start()
    coded = encode(tokens, 1024)
    most = [tracemalloc.get_traced_memory()[1]]
    tracemalloc.reset_peak()
    assert (decode(*coded, len(tokens), 1024) == tokens).all()
    most.append(tracemalloc.get_traced_memory()[1])
    tracemalloc.stop()
    assert max(most) < 21 * len(tokens)


def test_mixture_meets_targets_and_takes_nothing_more_than_twice(spark):
    rows = [(k, "w " * (k % 90), ["a", "b", None][min(k % 10, 2)]) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    sizes, taken = mixing.mixture(docs)
    got = sizes.join(taken.groupBy("id").agg(F.sum("n_words").alias("taken")), "id", "left").fillna(0, ["taken"]).collect()
    assert len(got) == 600 and all(r.taken <= 2 * r.size for r in got)
    for source in ("a", "b", None):
        own = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(130, 0.02 * own[0].target)
    assert abs(sum({r.source: r.target for r in got}.values()) - 1.5 * sum(r.size for r in got)) < 1e-6
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(F.regexp_count("text", F.lit("w")))).first()[0] == sum(r.taken for r in got)


def test_pseudonyms_are_valid_linked_and_one_to_one(spark):
    text = "4111111111111111, +1 (555) 010-0199, 10.0.0.1 and 2024-02-29; not 4111111111111112 or 2023-02-29."  # made-up values
    docs = spark.createDataFrame([(1, text), (2, text), (3, None), (4, "")], "doc_id int, text string")
    one, two, none, empty = (tuple(r) for r in pseudonyms.pseudonymised(docs, "key").orderBy("doc_id").collect())
    assert one[1:] == two[1:] and one[2] == 4 and none[1:] == (None, 0) and empty[1:] == ("", 0)
    assert "4111111111111111" not in one[1] and "4111111111111112 or 2023-02-29." in one[1] and len(one[1].split(",")[0]) == 16
    moved = pseudonyms.permuted(F.col("id"), (19, 23), "key", "test")
    assert sorted(r[0] for r in spark.range(19 * 23).select(moved).collect()) == list(range(19 * 23))


def test_card_numbers_are_found_beside_other_numbers(spark):
    card, spaced = "4111111111111111", "4111 1111 1111 1111"  # made-up values, as all below
    texts = [card, spaced, f"{card} 123", f"12 {card}", f"1234 {spaced} 12 987", f"{card} 2024-02-29", f"{card} 10.0.0.1", f"{card} 12ab", f"{card}-{card}",
             "10 20 30 40 50 60 70 80 91", "1 " * 3000 + card]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = [r.text for r in pseudonyms.pseudonymised(docs, "key").orderBy("doc_id").collect()]
    new, wide = got[:2]
    assert new != card and wide.replace(" ", "") == new
    assert got[2:5] == [f"{new} 123", f"12 {new}", f"1234 {wide} 12 987"] and got[7:] == [f"{new} 12ab", f"{new}-{new}", texts[9], "1 " * 3000 + new]
    assert all(a.startswith(f"{new} ") and a[17:] != b[17:] for a, b in zip(got[5:7], texts[5:7]))


def test_conversations_follow_quotes(spark):
    rows = [(1, "First\nmessage"), (2, "Reply\n> first  message"), (3, "Third\n> Reply\n>> First\n>> message"), (4, "Lost\n> unknown\n>> First message"), (5, None), (6, "")]
    found = quotes.conversations(spark.createDataFrame(rows, "message_id long, text string")).orderBy("message_id").collect()
    assert [(r.conversation_id, r.depth, r.parent_id, r.text) for r in found] == [
        (1, 0, None, "First\nmessage"), (1, 1, 1, "Reply"), (1, 2, 2, "Third"), (1, 2, 1, "Lost"), (5, 0, None, None), (6, 0, None, "")]


def test_replies_to_parts_and_deep_quotes_find_their_conversation(spark):
    # Made-up messages.
    first = "Hello all,\n\nshall we meet on Monday morning?\n\nWho brings the\nold projector along?"
    rows = [(1, first), (2, "Hello all,\n\nsomething else"), (3, "> shall we meet on Monday morning?\nYes.\n> Who brings the old projector along?\nI do."),
            (4, "Only this\n> old projector along?"), (5, "Deep\n> lost\n>> lost too\n>>> gone\n>>>> never seen\n> > > > > Hello all,\n>>>>> something else"),
            (6, "Greeting\n> Hello all,\n>> Only this")]
    found = quotes.conversations(spark.createDataFrame(rows, "message_id long, text string")).orderBy("message_id").collect()
    assert [(r.conversation_id, r.depth, r.parent_id) for r in found] == [(1, 0, None), (2, 0, None), (1, 1, 1), (1, 1, 1), (2, 5, 2), (1, 3, 4)]


def test_fingerprints_tell_equal_alike_and_other_texts(spark):
    words = [f"t{k}" for k in range(200)]
    texts = [" ".join(words[k : k + 60]) for k in range(0, 140, 7)] + [" ".join(words[:60]), "", None, "rare words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    lexicon = fingerprints.lexicon(docs, commonest=0.9)
    prints = {r[0]: r[1] for r in docs.select("doc_id", fingerprints.fingerprint(F.col("text"), lexicon)).collect()}
    assert prints[0] == prints[20] and prints[21] == prints[22] and prints[0] != prints[1]
    pairs = spark.createDataFrame([(prints[0], prints[20]), (prints[0], prints[1]), (prints[0], prints[19])], "a string, b string")
    same, near, far = (r[0] for r in pairs.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect())
    assert same == 1 and same > near >= far


def test_classifier_chain_on_held_out_texts(spark):
    rng = np.random.default_rng(2)
    rows = []
    for k in range(1200):
        rude, poor = rng.random() < 0.3, rng.random() < 0.4
        rows.append((k, " ".join([*(f"n{x}" for x in rng.integers(0, 400, 30)), *["blorp!"] * rude, *["zzz"] * poor]), int(not poor), int(rude)))  # made-up insult
    table = spark.createDataFrame(rows, "doc_id int, text string, quality int, toxic int")
    chain = toxicity.train(table.select("doc_id", "text"), table.where("doc_id < 800").select("doc_id", "quality", "toxic"))
    judged = toxicity.judged(table.where("doc_id >= 800"), chain).collect()
    assert np.mean([(r.p_toxic >= 0.5) == r.toxic and (r.p_quality >= 0.5) == r.quality for r in judged]) > 0.97
    nothing = toxicity.train(table.select("doc_id", "text"), table.limit(0).select("doc_id", "quality", "toxic"))
    assert toxicity.judged(table.limit(2), nothing).count() == 2


def test_columns_with_clashing_names_and_rows_that_share_an_id_stay_apart(spark):
    clashing = ["id", "copy", "row", "mix", "mix_own", "overlap"]
    rows = [(k // 2, "some words of text " * (k + 1), "a", *(f"{name} {k}" for name in clashing)) for k in range(20)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string, " + ", ".join(f"{name} string" for name in clashing))
    items = spark.createDataFrame([(1, "nothing here")], "item_id int, text string")
    assert sorted(map(tuple, decontamination.remove_test_items(docs, items).collect())) == sorted(rows)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    sizes = {row[3]: len(row[1].split()) for row in rows}
    for row in mixed.groupBy(*clashing).agg(F.sum(F.regexp_count("text", F.lit(r"\w+"))).alias("taken")).collect():
        assert row.taken <= 2 * sizes[row.id] and row.overlap.split()[1] == row.mix.split()[1] == row.id.split()[1]
