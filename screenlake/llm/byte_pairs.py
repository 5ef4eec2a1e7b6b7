"""Byte-level byte-pair encoding in time linear in the text, and its decoding.

Merging pairs by rank looks at a word again after every merge. Here an Aho-Corasick automaton over the vocabulary gives
the longest token at each place, and the encoder steps back to a shorter one where two tokens can't be neighbours. Two
can if merging their joint bytes by rank ends with just these two. Only one sequence of tokens has no pair that can't,
and that is the one merging gives. pyahocorasick takes text, so each byte is seen as its Latin-1 character.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, functions as F, types as T

from screenlake.llm.hashing import portions

OTHER_SPACES = r"\t\x0b-\r\x85\xa0  -     　"
SPACES = r" \n" + OTHER_SPACES
#: A text falls into stretches before each space or line end that follows another character. No token crosses them.
STRETCH = re.compile(rf"[{SPACES}]*+[^{SPACES}]++(?:[{OTHER_SPACES}][{SPACES}]*+[^{SPACES}]*+)*+|[{SPACES}]++")

#: The split pattern of the vocabulary, with the letters and numbers to be filled in.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^\s{L}{N}]+|\s+(?!\S)|\s+"

#: The encoders of this Python worker, which serves many tasks.
_encoders: dict[str, BytePairs] = {}


def unicode_class(name: str) -> str:
    """A set of the characters that tiktoken counts to a Unicode class; regex may know a newer Unicode."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single = {bytes([k]): k for k in range(256)}
    asked = tiktoken.Encoding(name, pat_str=rf"\p{{{name}}}+", mergeable_ranks=single, special_tokens={})
    own, known = set(bytes(asked.encode_ordinary(every)).decode()), set(regex.findall(rf"\p{{{name}}}", every))
    return rf"[\p{{{name}}}--[\0{ranges(known - own)}]]{ranges(own - known)}"


def ranges(characters: set[str]) -> str:
    runs = [[point for _, point in run] for _, run in groupby(enumerate(sorted(map(ord, characters))), lambda x: x[1] - x[0])]
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)


@lru_cache(4)
def vocabulary(path: str) -> dict[int, bytes]:
    """The tokens of a rank file: lines of a base64 token and its rank."""
    with open(path, "rb") as file:
        return {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, file)}


def joined(ids: bytes, tokens: dict[int, bytes]) -> bytes:
    """The bytes that token ids stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class BytePairs:
    """The encoder of a rank file. It keeps the tokens of the stretches it has met, up to `keep` characters of them."""

    def __init__(self, path: str, keep: int = 1 << 21):
        self.tokens = vocabulary(path)
        self.ranks = {token: rank for rank, token in self.tokens.items()}
        self.codes = {rank: rank.to_bytes(4, "little") for rank in self.tokens}
        self.pieces = regex.compile(PIECES.format(L=unicode_class("L"), N=unicode_class("N")), regex.V1)
        self.sizes = {rank: len(token) for rank, token in self.tokens.items()}
        self.reach = max(self.sizes.values())
        self.halves: dict[int, tuple[int, int]] = {}
        self.fit = lru_cache(1 << 17)(lambda left, right: self._stay_apart(left, right, len(self.tokens) + 1))
        self.shorter: dict[int, int | None] = {}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for rank, token in sorted(self.tokens.items()):
            if len(token) == 1 or self._split(rank, token):
                self.automaton.add_word(token.decode("latin-1"), rank)
        for letters, rank in self.automaton.items():
            starts = (letters[:size] for size in range(len(letters) - 1, 0, -1))
            self.shorter[rank] = next((self.automaton.get(start) for start in starts if start in self.automaton), None)
        self.automaton.make_automaton()
        self.known, self.keep, self.size = {}, keep, 0

    def _split(self, rank: int, token: bytes) -> bool:
        """Note the two tokens whose merge gives this one; False if merging by rank never gives it."""
        for at in range(1, len(token)):
            left, right = self.ranks.get(token[:at], rank), self.ranks.get(token[at:], rank)
            if left < rank and right < rank and self._stay_apart(left, right, rank):
                self.halves[rank] = left, right
                return True
        return False

    def _stay_apart(self, left: int, right: int, limit: int) -> bool:
        """Whether merges of ranks below limit leave these neighbours as they are.

        Their last merges are undone, latest first. At no time may the tokens that meet between them have had a merge
        with a lower rank than the next one that did happen. Of equal ranks, the left merge happens first.
        """
        while True:
            joint = self.ranks.get(self.tokens[left] + self.tokens[right])
            if joint is not None and joint < limit:
                return False
            if left in self.halves and (left > right or right not in self.halves):
                limit, left = left, self.halves[left][1]
            elif right in self.halves:
                limit, right = right + 1, self.halves[right][0]
            else:
                return True

    def _merged(self, piece: bytes) -> list[int]:
        """The tokens of one piece of text."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        letters, found, at, dead = piece.decode("latin-1"), [], 0, set()
        longest, reach, sizes, fit = self.automaton.iter_long, self.reach, self.sizes, self.fit
        _, token = next(longest(letters[:reach]))
        while True:
            end = at + sizes[token]
            if end not in dead and (not found or fit(found[-1], token)):
                found.append(token)
                if end == len(letters):
                    return found
                at = end
                _, token = next(longest(letters[at : at + reach]))
            elif self.shorter[token] is not None:
                token = self.shorter[token]
            else:
                dead.add(at)
                token = found.pop()
                at -= sizes[token]

    def encode(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit integers."""
        stretches = STRETCH.findall(text)
        for new in set(stretches).difference(self.known):
            self.size += len(new)
            self.known[new] = b"".join(self.codes[x] for piece in self.pieces.findall(new) for x in self._merged(piece.encode()))
        ids = b"".join(map(self.known.__getitem__, stretches))
        if self.size > self.keep:
            self.known, self.size = {}, 0
        return ids


def encoder(path: str) -> BytePairs:
    if path not in _encoders:
        _encoders[path] = BytePairs(path)
    return _encoders[path]


def encoded(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text", with_bytes: bool = False) -> DataFrame:
    """Per row: its id, and tokens, the ids of its text as little-endian unsigned 32-bit integers.

    ranks is the path of a rank file that every machine has. with_bytes adds bytes, what the ids decode to, in the same
    pass. A null text counts as empty and has no tokens. Rows with equal or null ids stay apart. Other columns are ignored.
    """
    names = ["tokens", "bytes"] if with_bytes else ["tokens"]
    schema = T.StructType([docs.schema[id_col], *(T.StructField(name, T.BinaryType()) for name in names)])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(ranks)
        for batch in batches:
            for part in portions(batch, text_col):
                columns = [[own.encode(text or "") for text in part[text_col].to_pylist()]]
                if with_bytes:
                    columns.append([joined(ids, own.tokens) for ids in columns[0]])
                yield pa.RecordBatch.from_arrays([part[id_col], *(pa.array(x, pa.binary()) for x in columns)], [id_col, *names])

    return docs.select(id_col, text_col).mapInArrow(encode, schema)


def decoded(tokens: Column | str, ranks: str) -> Column:
    """The bytes that a column of token ids stands for; null stays null."""

    @F.arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        return pa.array([None if ids is None else joined(ids, vocabulary(ranks)) for ids in column.to_pylist()], pa.binary())

    return decode(tokens)
