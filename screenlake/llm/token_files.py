"""Write a corpus as compressed token ids and read it back.

A token file set is a Parquet folder with a row for each segment: whole documents in ascending id order, their sizes,
the segment's id counts, and blocks of arithmetic code with a checksum each. Spark's writer commits the rows, so the
folder may lie in any store and a lost task leaves nothing behind.
"""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from screenlake.llm import hashing
from screenlake.llm.range_coder import decode, encode

SEGMENT = "part int, segment int, n_tokens long, ids array<long>, sizes array<long>, counts binary, blocks array<binary>, checks array<long>"
#: The encoders of this Python worker, which serves many tasks.
_encoders: dict[tuple[str, bool], Encoder] = {}


class Encoder:
    """A tokenizer file's ids for whole texts.

    words_apart tells that the tokenizer drops white space, joins no letters with anything but letters, takes A-Z for a-z,
    passes words of a-z to its model as they are, and marks the end of each run of letters with </w>. Then each distinct
    word is encoded once and kept, up to `keep` words. Beyond that, the half used most stays.
    """

    def __init__(self, path: str, words_apart: bool, keep: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.words_apart, self.keep = Tokenizer.from_file(path), words_apart, keep
        self.words, self.uses = pa.array([], pa.string()), np.zeros(0, np.int64)
        self.codes = Runs.of([])
        if words_apart:
            vocabulary = self.tokenizer.get_vocab()
            self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
            self.ends[[number for token, number in vocabulary.items() if token.endswith("</w>")]] = True

    def __call__(self, texts: pa.Array) -> Runs:
        """The ids of each text; null counts as empty."""
        texts = pc.fill_null(texts, "")
        if not self.words_apart:
            return Runs.of(self._plain(texts.to_pylist()))
        parts = pc.ascii_split_whitespace(texts)
        words = parts.flatten().dictionary_encode()
        numbers = self._numbers(words.dictionary)
        own = self.codes.take(numbers[words.indices.to_numpy()])
        bounds = parts.offsets.to_numpy()
        return Runs(own.ids, own.bounds[bounds - bounds[0]])

    def _plain(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, "<u4").tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """The places of distinct words among those known, once the others are learnt."""
        if len(self.words) > self.keep:
            most = np.sort(np.argsort(-self.uses, kind="stable")[: self.keep // 2])
            self.words, self.codes, self.uses = self.words.take(pa.array(most)), self.codes.take(most), self.uses[most]
        at = pc.index_in(words, value_set=self.words)
        missing = pc.is_null(at).to_numpy(zero_copy_only=False)
        at = pc.fill_null(at, 0).to_numpy().copy()
        if missing.any():
            at[missing] = self._learn(words.filter(pa.array(missing)))
        self.uses[at] += 1
        return at

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode new words and return their places. Marks after a run of letters have ids of their own."""
        stems = pc.ascii_lower(pc.ascii_rtrim(words, characters=string.punctuation))
        stems = pc.if_else(pc.utf8_is_alpha(stems), stems, None).dictionary_encode()
        runs, stem_of = stems.dictionary, pc.fill_null(stems.indices, -1).to_numpy()
        place = pc.index_in(runs, value_set=self.words)
        new = runs.filter(pc.is_null(place))
        place = pc.fill_null(place, -1).to_numpy().copy()
        place[place < 0] = len(self.words) + np.arange(len(new))
        self._add(new, Runs.of(self._letters(new.to_pylist())))

        texts, sizes = words.to_pylist(), pc.utf8_length(runs).to_numpy()[stem_of].tolist() if len(runs) else [0] * len(words)
        ends = pa.array([text[size:] if stem >= 0 else text for text, size, stem in zip(texts, sizes, stem_of.tolist())], pa.string()).dictionary_encode()
        # Each word is a run of letters, or none, and what follows it.
        parts = self.codes.followed_by(Runs.of([b"", *self._plain(ends.dictionary.to_pylist())]))
        none = len(self.words)
        pairs = np.stack([np.where(stem_of >= 0, np.append(place, none)[stem_of], none), none + 1 + ends.indices.to_numpy()], axis=1)
        both = parts.take(pairs.ravel())
        # Words in small letters without marks are known by now.
        at = pc.index_in(words, value_set=new)
        left = pc.is_null(at).to_numpy(zero_copy_only=False)
        at = none - len(new) + pc.fill_null(at, 0).to_numpy()
        at[left] = none + np.arange(left.sum())
        self._add(words.filter(pa.array(left)), Runs(both.ids, both.bounds[::2]).take(np.flatnonzero(left)))
        return at

    def _add(self, words: pa.Array, codes: Runs) -> None:
        self.words, self.codes = pa.concat_arrays([self.words, words]), self.codes.followed_by(codes)
        self.uses = np.append(self.uses, np.zeros(len(words), np.int64))

    def _letters(self, texts: list[str]) -> list[bytes]:
        """Codes of runs of letters: the model's own for a-z, and of others many at a time, as each ends with a marked token."""
        codes, tokenize = {}, self.tokenizer.model.tokenize
        others = [text for text in texts if not text.isascii()]
        for at in range(0, len(others), 500):
            some = others[at : at + 500]
            ids = self._plain([" ".join(some)])[0]
            cuts = [0, *(4 * np.flatnonzero(self.ends[np.frombuffer(ids, "<u4")]) + 4).tolist()]
            codes.update(zip(some, [ids[a:b] for a, b in zip(cuts, cuts[1:])] if len(cuts) == len(some) + 1 else self._plain(some)))
        return [codes[text] if text in codes else array("I", [token.id for token in tokenize(text)]).tobytes() for text in texts]


@dataclass
class Runs:
    """Runs of ids: ids[bounds[k]:bounds[k + 1]]."""

    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, codes: list[bytes]) -> Runs:
        return cls(np.frombuffer(b"".join(codes), "<u4"), np.cumsum([0, *map(len, codes)]) // 4)

    def take(self, at: np.ndarray) -> Runs:
        sizes = np.diff(self.bounds)[at]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        return Runs(self.ids[np.repeat(self.bounds[at] - bounds[:-1], sizes) + np.arange(bounds[-1])], bounds)

    def followed_by(self, more: Runs) -> Runs:
        return Runs(np.concatenate([self.ids, more.ids]), np.concatenate([self.bounds, more.bounds[1:] + self.bounds[-1]]))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                      words_apart: bool = False, block: int = 1024, segment: int = 4 << 20) -> None:
    """Encode every text, add end_id to each, and write all ids to a new folder in ascending document id order.

    Null counts as empty, so every document has at least its end id. Rows with equal ids stay apart, in any order, and
    null ids come first. A segment holds about `segment` ids, more if one document does. Other columns are ignored.
    """

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (tokenizer, words_apart) not in _encoders:
            _encoders[tokenizer, words_apart] = Encoder(tokenizer, words_apart)
        encoder = _encoders[tokenizer, words_apart]
        part, number, ids, sizes, codes = TaskContext.get().partitionId(), 0, [], [], []

        def flushed() -> pa.RecordBatch:
            tokens = np.concatenate(codes)
            codes.clear()
            counts, blocks, checks = encode(tokens, block)
            row = {"part": part, "segment": number, "n_tokens": len(tokens), "ids": ids, "sizes": sizes, "counts": counts, "blocks": blocks, "checks": checks}
            return pa.RecordBatch.from_pylist([row], SCHEMA)

        for batch in batches:
            for rows in hashing.portions(batch, "text"):
                found = encoder(rows["text"])
                tokens, ends = np.insert(found.ids, found.bounds[1:], end_id), found.bounds[1:] + np.arange(1, len(rows) + 1)
                known, at, first = rows["id"].to_pylist(), 0, 0
                while at < len(rows):
                    # A segment ends with the document that fills it.
                    upto = min(len(rows), int(np.searchsorted(ends, first + segment - sum(sizes))) + 1)
                    codes.append(tokens[first : ends[upto - 1]])
                    ids += known[at:upto]
                    sizes += np.diff(ends[at:upto], prepend=first).tolist()
                    at, first = upto, int(ends[upto - 1])
                    if sum(sizes) >= segment:
                        yield flushed()
                        number, ids, sizes = number + 1, [], []
        if ids:
            yield flushed()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(code, SEGMENT).write.parquet(path)


SCHEMA = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("n_tokens", pa.int64()), ("ids", pa.list_(pa.int64())),
                    ("sizes", pa.list_(pa.int64())), ("counts", pa.binary()), ("blocks", pa.list_(pa.binary())), ("checks", pa.list_(pa.int64()))])


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id", block: int = 1024) -> DataFrame:
    """Per document: its id, start (the ids of all documents before it), n_tokens and tokens.

    tokens are little-endian unsigned 32-bit integers. A damaged block fails the read.
    """
    segments = spark.read.schema(SEGMENT).parquet(path)
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("own"))
    before = parts.select("part", (F.sum("own").over(Window.orderBy("part")) - F.col("own")).alias("before"))
    inside = Window.partitionBy("part").orderBy("segment")
    starts = (segments.select("part", "segment", "n_tokens").join(before, "part")
              .select("part", "segment", (F.col("before") + F.sum("n_tokens").over(inside) - F.col("n_tokens")).alias("start")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1).to_pylist()[0]
                tokens = decode(row["counts"], row["blocks"], row["checks"], row["n_tokens"], block).tobytes()
                ends = np.cumsum(row["sizes"])
                first = ends - row["sizes"]
                for at in range(0, len(ends), 2000):
                    some = slice(at, at + 2000)
                    yield pa.RecordBatch.from_pydict({
                        "id": pa.array(row["ids"][some], pa.int64()), "start": row["start"] + first[some], "n_tokens": pa.array(row["sizes"][some], pa.int64()),
                        "tokens": pa.array([tokens[4 * a : 4 * b] for a, b in zip(first[some], ends[some])], pa.binary())})

    return segments.join(starts, ["part", "segment"]).mapInArrow(
        read, "id long, start long, n_tokens long, tokens binary").withColumnRenamed("id", id_col)
