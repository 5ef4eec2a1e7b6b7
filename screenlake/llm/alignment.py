"""Align the tokens of two tokenizers on the same texts, and count which tokens end together.

Two tokens that end at one place of a text share their last bytes, so one's bytes end with the other's. The vocabularies
therefore bound the pairs that any corpus can hold: a few hundred thousand. A minimal perfect hash numbers them. Each
task counts into a dense vector of that length, and the vectors are added up as a tree. A second pass aligns the texts
again and looks the counts up.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F, types as T

from screenlake.llm.byte_pairs import STRETCH
from screenlake.llm.hashing import portions
from screenlake.llm.perfect_hash import PerfectHash
from screenlake.llm.storage import saved

#: The aligners of this Python worker, which serves many tasks.
_aligners: dict[tuple[str, str], Aligner] = {}
VECTOR = "part long, counts binary"
#: Bytes of text aligned at once: the more, the fewer stretches are tokenized again.
PORTION = 6 << 20
#: Stretches that are tokenized as one text.
BUNDLE = 64


@dataclass
class Stretches:
    """The distinct stretches of some texts, their tokens, and the links: pairs of tokens that end together.

    Tokens follow `order`, the numbers of the whole stretches. The links are the tokens' places, in the same order.
    """

    rows: list[np.ndarray]
    whole: np.ndarray
    order: np.ndarray
    firsts: np.ndarray
    seconds: np.ndarray
    first_owners: np.ndarray
    second_owners: np.ndarray
    first_links: np.ndarray
    second_links: np.ndarray

    def keys(self) -> np.ndarray:
        return pair_keys(self.firsts[self.first_links], self.seconds[self.second_links])

    def owners(self) -> np.ndarray:
        """The stretch of each link."""
        return self.first_owners[self.first_links]

    def counts(self) -> np.ndarray:
        """A row for each stretch: its tokens of either kind and its links."""
        return np.column_stack([np.bincount(x, minlength=len(self.whole)) for x in (self.first_owners, self.second_owners, self.owners())])


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first.astype(np.uint64) << np.uint64(32) | second.astype(np.uint64)


class Aligner:
    """A byte-level tokenizer of the tokenizers library and a sentencepiece model with byte fallback.

    Both see a text behind a space, which the model adds itself.
    """

    def __init__(self, first: str, second: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first, self.second = Tokenizer.from_file(first), SentencePieceProcessor(model_file=second)
        self.first.encode_special_tokens = True
        # Byte-level vocabularies write printable Latin-1 bytes as themselves and the others from U+0100 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        letters = {chr(k): k for k in plain} | {chr(256 + k): x for k, x in enumerate(x for x in range(256) if x not in plain)}
        self.first_bytes = [b""] * self.first.get_vocab_size()
        for token, number in self.first.get_vocab().items():
            self.first_bytes[number] = bytes(letters[x] for x in token) if set(token) <= letters.keys() else token.encode()
        self.second_bytes = [self._bytes(k) for k in range(self.second.get_piece_size())]
        self.first_sizes, self.second_sizes = (np.array(list(map(len, x)), np.int64) for x in (self.first_bytes, self.second_bytes))
        self.space = self.second.piece_to_id("▁")
        self.marked = [f"{k}{sign}" for known, signs in ((self.first_bytes, ",|"), (self.second_bytes, ",;")) for k in range(len(known)) for sign in signs]

    def _bytes(self, number: int) -> bytes:
        piece = self.second.id_to_piece(number)
        return bytes([int(piece[3:5], 16)]) if self.second.is_byte(number) else piece.replace("▁", " ").encode()

    def possible_pairs(self) -> np.ndarray:
        """The keys of all pairs in which one token's bytes end with the other's."""
        by_bytes, pairs = (defaultdict(list), defaultdict(list)), []
        for known, tokens in zip(by_bytes, (self.first_bytes, self.second_bytes)):
            for number, token in enumerate(tokens):
                known[token].append(number)
        for token, numbers in by_bytes[0].items():
            pairs += [(a, b) for at in range(len(token)) for b in by_bytes[1].get(token[at:], ()) for a in numbers]
        for token, numbers in by_bytes[1].items():
            pairs += [(a, b) for at in range(1, len(token)) for a in by_bytes[0].get(token[at:], ()) for b in numbers]
        return pair_keys(*np.array(pairs, np.int64).reshape(-1, 2).T)

    def align(self, texts: list[str | None]) -> Stretches:
        """Tokenize every distinct stretch of the texts once and find the tokens that end together.

        No token crosses a stretch. A stretch isn't whole if the bytes of its tokens differ from its own.
        """
        numbers: dict[str, int] = {}
        rows = [np.array([numbers.setdefault(x, len(numbers)) for x in STRETCH.findall(f" {text}")] if text else [], np.int64) for text in texts]
        stretches = list(numbers)
        # Neighbours are tokenized together, unless white space at the end of one would run into the next.
        closed = np.flatnonzero([x[-1].isspace() for x in stretches]) + 1
        cuts = np.unique(np.concatenate([np.arange(0, len(stretches), BUNDLE), closed, [len(stretches)]])).tolist()
        order, firsts, seconds = [], [], []
        ranges = list(zip(cuts, cuts[1:]))
        while ranges:
            failed = []
            for at in range(0, len(ranges), 200):
                some = ranges[at : at + 200]
                for (begin, end), tokens in zip(some, self._tokens(["".join(stretches[a:b]) for a, b in some])):
                    if tokens:
                        order.extend(range(begin, end))
                        firsts.extend(tokens[0])
                        seconds.extend(tokens[1])
                    elif end - begin > 1:
                        failed += [(k, k + 1) for k in range(begin, end)]
            ranges = failed
        order, firsts, seconds = (np.array(x, np.int64) for x in (order, firsts, seconds))
        whole = np.zeros(len(stretches), bool)
        whole[order] = True
        ends = np.cumsum(np.array([len(x.encode()) for x in stretches], np.int64)[order])
        first_ends, second_ends = np.cumsum(self.first_sizes[firsts]), np.cumsum(self.second_sizes[seconds])
        owners = [order[np.searchsorted(ends, x)] for x in (first_ends, second_ends)]
        links = [np.flatnonzero(np.isin(a, b)) for a, b in ((first_ends, second_ends), (second_ends, first_ends))]
        return Stretches(rows, whole, order, firsts, seconds, *owners, *links)

    def _tokens(self, texts: list[str]) -> list[tuple[list[int], list[int]] | None]:
        """Both tokenizers' ids of each text; None if either doesn't give its bytes back."""
        firsts = [x.ids for x in self.first.encode_batch_fast(texts, add_special_tokens=False)]
        return [(a, b) if text.encode() == spelled(a, self.first_bytes) == spelled(b, self.second_bytes) else None
                for text, a, b in zip(texts, firsts, self._seconds(texts))]

    def _seconds(self, stretches: list[str]) -> list[list[int]]:
        """The model puts a space before what it gets: it replaces the stretch's own, or goes again before a line end."""
        spaced = [x[0] == " " for x in stretches]
        ids = self.second.encode([x[1:] if own else x for x, own in zip(stretches, spaced)], num_threads=1)
        return [(x or [self.space]) if own else x[1:] for x, own in zip(ids, spaced)]

    def groups(self, found: Stretches) -> list[str]:
        """Each stretch's groups, such as `a1,a2|b1;a3|b2,b3;`, put together from ids with the sign behind them."""
        a, b = np.arange(len(found.firsts)), np.arange(len(found.seconds))
        link_of_a, link_of_b = np.searchsorted(found.first_links, a), np.searchsorted(found.second_links, b)
        pieces = np.empty(len(a) + len(b), np.int64)
        pieces[a + np.concatenate([[0], found.second_links + 1])[link_of_a]] = 2 * found.firsts + (found.first_links[link_of_a] == a)
        pieces[b + found.first_links[link_of_b] + 1] = 2 * (len(self.first_bytes) + found.seconds) + (found.second_links[link_of_b] == b)
        signed, texts, at = list(map(self.marked.__getitem__, pieces.tolist())), [""] * len(found.whole), 0
        for number, end in zip(found.order.tolist(), np.cumsum(found.counts()[found.order, :2].sum(1)).tolist()):
            texts[number] = "".join(signed[at:end])
            at = end
        return texts


def spelled(ids: list[int], tokens: list[bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, ids))


def aligner(first: str, second: str) -> Aligner:
    if (first, second) not in _aligners:
        _aligners[first, second] = Aligner(first, second)
    return _aligners[first, second]


def count_pairs(docs: DataFrame, first: str, second: str, pairs: PerfectHash, text_col: str = "text") -> np.ndarray:
    """How often each possible pair of tokens ends together in all texts, in the order of the pairs' numbers."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, counts = aligner(first, second), np.zeros(len(pairs), np.int64)
        for batch in batches:
            for part in portions(batch, text_col, PORTION):
                found = own.align(part[text_col].to_pylist())
                used = [row for row in found.rows if found.whole[row].all()]
                uses = np.bincount(np.concatenate([*used, np.zeros(0, np.int64)]), minlength=len(found.whole))
                np.add.at(counts, pairs.numbers(found.keys()), uses[found.owners()])
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "counts": pa.array([counts.tobytes()], pa.binary())})

    return tree_sum(saved(docs.select(text_col).mapInArrow(count, VECTOR), "pair-counts"), len(pairs))


def tree_sum(vectors: DataFrame, size: int, fan: int = 16) -> np.ndarray:
    """Add up the vectors of parts 0, 1, 2, ...: `fan` neighbours at a time, until one is left."""

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), np.int64) for x in table["counts"])
        return pa.table({"part": [table["part"][0].as_py() // fan], "counts": pa.array([total.tobytes()], pa.binary())})

    width = (vectors.agg(F.max("part")).first()[0] or 0) + 1
    while width > 1:
        vectors = vectors.groupBy(F.floor(F.col("part") / fan)).applyInArrow(add, VECTOR)
        width = -(-width // fan)
    rows = vectors.collect()
    return np.frombuffer(rows[0].counts, np.int64) if rows else np.zeros(size, np.int64)


def alignments(docs: DataFrame, first: str, second: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, the tokens each tokenizer cuts its text into, and how they align.

    first is the file of a byte-level tokenizer, second that of a sentencepiece model; every machine has both. Byte
    places where tokens of both end cut them into groups, written `a1,a2|b1;a3|b2,b3`. n_links counts the pairs of
    tokens that end together, count_sum adds up how often each of them does so in all texts, and n_best counts those
    that do it most often for their second token, ties included. A null or empty text has no tokens, nor has one that
    either tokenizer doesn't give back byte by byte: its numbers are 0 and its groups ''. Rows with equal or null ids
    stay apart. Other columns are ignored.
    """
    pairs = PerfectHash(aligner(first, second).possible_pairs())
    counts = count_pairs(docs, first, second, pairs, text_col)
    partner = (pairs.keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
    most = np.zeros(int(partner.max(initial=0)) + 1, np.int64)
    np.maximum.at(most, partner, counts)
    best = counts == most[partner]
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    schema = T.StructType([docs.schema[id_col], *(T.StructField(x, T.LongType()) for x in names), T.StructField("groups", T.StringType())])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(first, second)
        for batch in batches:
            for part in portions(batch, text_col, PORTION):
                found = own.align(part[text_col].to_pylist())
                numbers, counted, owners = pairs.numbers(found.keys()), found.counts(), found.owners()
                sums = [np.bincount(owners, x[numbers], len(found.whole)).astype(np.int64) for x in (best, counts)]
                values = np.column_stack([counted, counted[:, 2], *sums])
                texts = own.groups(found)
                rows = [row if found.whole[row].all() else row[:0] for row in found.rows]
                totals = np.array([values[row].sum(0) for row in rows])
                groups = ["".join([texts[k] for k in row.tolist()])[:-1] for row in rows]
                yield pa.RecordBatch.from_arrays([part[id_col], *map(pa.array, totals.T), pa.array(groups, pa.string())], schema.fieldNames())

    return docs.select(id_col, text_col).mapInArrow(align, schema)
