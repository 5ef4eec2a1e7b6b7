"""Remove passages that an earlier document already holds, word by word, with repeated-phrase automata.

Two steps find the passages. First every block of documents sends the hashes of its word windows to the buckets of the
hash space, which confirm the windows that an earlier block holds too. Then each block compiles the passages made of
confirmed windows into Aho-Corasick automata, a shard at a time, and streams its documents through them to locate every
occurrence. Blocks follow the document id, so "earlier block" means "smaller id".
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from screenlake.llm import hashing
from screenlake.llm.blocks import buckets_of, plan_blocks, unpack

NO_ID = np.iinfo(np.int64).max


def remove_repeated_phrases(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13,
                            block_bytes: int = 4 << 20, shard_words: int = 400_000) -> DataFrame:
    """Per document: its id, the text that is left, n_words and n_removed.

    A word goes when a window of `window` consecutive words covers it whose words also start in a document with a
    smaller id. Words are runs of characters other than ASCII white space, and those left are joined by one space.
    Windows are judged on the input, so a passage stays in the first document that has it. A null or empty text has no
    words and gives an empty text. Rows without an id count as later than all others. Rows that share an id never
    remove each other's words. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    block, blocks = plan_blocks(rows, "id", "text", block_bytes)
    rows = rows.withColumn("block", block)

    def announce(table: pa.Table) -> pa.Table:
        found = hashing.words(*hashing.utf8(table["text"]))
        hashes = distinct(hashing.windows(found, window)[0])
        cuts = buckets_of(hashes, blocks)
        kept = np.flatnonzero(np.diff(cuts))
        return pa.table({
            "bucket": kept, "block": np.full(len(kept), table["block"][0].as_py()),
            "hashes": pa.array([hashes[cuts[k] : cuts[k + 1]].tobytes() for k in kept], pa.binary())})

    def confirm(table: pa.Table) -> pa.Table:
        """For each block, a bit per hash: whether an earlier block has it."""
        table = table.sort_by("block")
        parts = unpack(table["hashes"], np.uint64)
        together = np.concatenate(parts)
        order = np.argsort(together, kind="stable")
        ranked = together[order]
        later = np.zeros(len(order), bool)
        later[order[1:]] = ranked[1:] == ranked[:-1]
        answers = np.split(later, np.cumsum([len(part) for part in parts])[:-1])
        return pa.table({"block": table["block"], "bucket": table["bucket"],
                         "earlier": pa.array([np.packbits(x).tobytes() for x in answers], pa.binary()),
                         "n": [len(part) for part in parts]})

    def clean(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids = table["id"].fill_null(NO_ID).to_numpy()
        data, offsets = hashing.utf8(table["text"])
        found = hashing.words(data, offsets)
        answers = answers.sort_by("bucket")
        earlier = [np.unpackbits(bits, count=n).astype(bool)
                   for bits, n in zip(unpack(answers["earlier"], np.uint8), answers["n"].to_pylist())]
        limits, starts = last_first_ids(found, ids, window, np.concatenate(earlier) if earlier else np.zeros(0, bool))
        gone = locate(found, ids, starts, limits, window, shard_words)
        bounds = np.searchsorted(found.rows, np.arange(len(ids) + 1))
        texts, removed = [], []
        for k in range(len(ids)):
            words = data[offsets[k] : offsets[k + 1]].tobytes().split()
            out = gone[bounds[k] : bounds[k + 1]]
            removed.append(int(out.sum()))
            texts.append(b" ".join([w for w, x in zip(words, out.tolist()) if not x] if removed[-1] else words))
        return pa.table({"id": table["id"], "text": pa.array(texts, pa.binary()).cast(pa.string()),
                         "n_words": np.diff(bounds), "n_removed": pa.array(removed, pa.int64())})

    answers = (rows.groupBy("block").applyInArrow(announce, "bucket long, block long, hashes binary")
               .groupBy("bucket").applyInArrow(confirm, "block long, bucket long, earlier binary, n long"))
    cleaned = rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        clean, "id long, text string, n_words long, n_removed long")
    return cleaned.withColumnRenamed("id", id_col) if id_col != "id" else cleaned


def distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def last_first_ids(found: hashing.Words, ids: np.ndarray, window: int, earlier: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The repeated windows' first words and, for each, the smallest id that holds the window: -1 << 63 for an earlier block's."""
    hashes, starts = hashing.windows(found, window)
    owner = ids[found.rows[starts]]
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    first = np.concatenate([[True], ranked[1:] != ranked[:-1]]) if len(ranked) else np.zeros(0, bool)
    smallest = np.where(earlier, np.iinfo(np.int64).min, owner[order][first])
    limits = np.empty(len(hashes), np.int64)
    limits[order] = smallest[np.cumsum(first) - 1]
    repeated = limits < owner
    return limits[repeated], starts[repeated]


def locate(found: hashing.Words, ids: np.ndarray, starts: np.ndarray, limits: np.ndarray, window: int,
           shard_words: int) -> np.ndarray:
    """A flag for each word: whether a repeated passage covers it.

    Passages are the longest runs of repeated windows. One found in a document counts there if all its windows start in
    a document with a smaller id.
    """
    count = len(found.hashes)
    if not len(starts):
        return np.zeros(count, bool)
    cuts = np.flatnonzero((np.diff(starts) != 1) | (np.diff(found.rows[starts]) != 0)) + 1
    begins = starts[np.concatenate([[0], cuts])]
    ends = starts[np.concatenate([cuts - 1, [len(starts) - 1]])] + window
    newest = np.maximum.reduceat(limits, np.concatenate([[0], cuts]))
    involved = np.flatnonzero(np.bincount(found.rows[begins], minlength=len(ids)))
    bounds = np.searchsorted(found.rows, np.arange(len(ids) + 1))
    letters = spelled(found.hashes)
    from_, to = [], []
    for automaton, sizes, owners in automata(letters, begins, ends, newest, shard_words):
        for row in involved:
            base, id_ = int(bounds[row]), ids[row]
            for last, passage in automaton.iter(letters[3 * base : 3 * int(bounds[row + 1])]):
                if owners[passage] < id_:
                    to.append(base + (last + 1) // 3)
                    from_.append(to[-1] - sizes[passage])
    return hashing.covered(np.array(from_, np.int64), np.array(to, np.int64), count)


def spelled(hashes: np.ndarray) -> str:
    """The words in three letters each. Few letters keep the automata's nodes small; the first has an alphabet of its own."""
    known = distinct(hashes)
    numbers = np.searchsorted(known, hashes)
    base = int(np.ceil(len(known) ** (1 / 3))) + 1
    letters = np.empty((len(hashes), 3), np.uint32)
    letters[:, 0] = numbers % base + 0x10000
    letters[:, 1] = numbers // base % base + 0x20000
    letters[:, 2] = numbers // base // base + 0x20000
    return letters.tobytes().decode("utf-32-le")


def automata(letters: str, begins: np.ndarray, ends: np.ndarray, newest: np.ndarray,
             shard_words: int) -> Iterator[tuple[ahocorasick.Automaton, list[int], list[int]]]:
    """Automata of the distinct passages, each over about shard_words words, with the passages' sizes and newest ids."""
    automaton, sizes, owners, total = ahocorasick.Automaton(ahocorasick.STORE_INTS), [], [], 0
    for begin, end, owner in zip(begins.tolist(), ends.tolist(), newest.tolist()):
        automaton.add_word(letters[3 * begin : 3 * end], len(sizes))
        sizes.append(end - begin)
        owners.append(owner)
        total += end - begin
        if total >= shard_words:
            automaton.make_automaton()
            yield automaton, sizes, owners
            automaton, sizes, owners, total = ahocorasick.Automaton(ahocorasick.STORE_INTS), [], [], 0
    if sizes:
        automaton.make_automaton()
        yield automaton, sizes, owners
