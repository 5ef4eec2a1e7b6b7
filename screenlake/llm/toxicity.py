"""Judge texts by a chain of linear classifiers, one for each labelled category.

Each classifier sees a text's words and what the earlier ones think of it. While training, those opinions come from
classifiers that have not seen the text, so that the chain learns how far it can trust them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from screenlake.llm import hashing

BITS = 18
#: Standard deviations by which a word's texts must be off the mean share of a label.
EVIDENCE = 4.5
#: ASCII characters other than letters and digits part words.
PARTED = np.array([b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)


@dataclass
class Words:
    """The distinct word classes of some texts: pairs of a text's number and a class."""

    texts: np.ndarray
    classes: np.ndarray
    count: int

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Words:
        data, offsets = hashing.utf8(column)
        found = hashing.words(PARTED[data], offsets, lower=True)
        pairs = np.sort(found.rows.astype(np.int64) << BITS | (found.hashes >> np.uint64(64 - BITS)).astype(np.int64))
        pairs = pairs[np.concatenate([[True], pairs[1:] != pairs[:-1]])] if len(pairs) else pairs
        return cls(pairs >> BITS, pairs & (1 << BITS) - 1, len(column))

    def sums(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.texts, weights[self.classes], self.count)

    def only(self, chosen: np.ndarray) -> Words:
        number = np.cumsum(chosen) - 1
        kept = chosen[self.texts]
        return Words(number[self.texts[kept]], self.classes[kept], int(chosen.sum()))


@dataclass
class Linear:
    """A logistic model of a text's words and of the earlier categories' log-odds."""

    bias: float
    words: np.ndarray
    earlier: np.ndarray

    def odds(self, words: Words, earlier: np.ndarray) -> np.ndarray:
        return self.bias + words.sums(self.words) + earlier @ self.earlier


def fitted(words: Words, earlier: np.ndarray, labels: np.ndarray, steps: int = 60) -> Linear:
    """A logistic model fitted by full gradients. Words count by how unevenly they are spread over the two labels."""
    yes, size = labels.sum(), len(labels)
    bias = float(np.log((yes + 0.5) / (size - yes + 0.5)))
    weights, trust = np.zeros(1 << BITS), np.zeros(earlier.shape[1])
    if not 0 < yes < size:
        return Linear(bias, weights, trust)
    held = np.bincount(words.classes, labels[words.texts], 1 << BITS), np.bincount(words.classes, minlength=1 << BITS)
    ratio = np.log((held[0] + 1) / (yes + 2)) - np.log((held[1] - held[0] + 1) / (size - yes + 2))
    # Among so many words some are uneven by chance, so only those count that are very unlikely to be.
    share = yes / size
    unlikely = np.abs(held[0] - share * held[1]) >= EVIDENCE * np.sqrt(share * (1 - share) * held[1] + 1)
    scale = ratio * unlikely
    moments = [np.zeros(len(weights)), np.zeros(len(trust)), 0.0]
    squares = [np.zeros(len(weights)), np.zeros(len(trust)), 0.0]
    values = [weights, trust, 0.0]
    for step in range(1, steps + 1):
        odds = values[2] + words.sums(values[0] * scale) + earlier @ values[1]
        error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels) / size
        slopes = [np.bincount(words.classes, error[words.texts], 1 << BITS) * scale + 1e-5 * values[0], earlier.T @ error + 1e-4 * values[1], error.sum()]
        for k, slope in enumerate(slopes):
            moments[k] = 0.9 * moments[k] + 0.1 * slope
            squares[k] = 0.99 * squares[k] + 0.01 * slope * slope
            values[k] = values[k] - 0.1 * (moments[k] / (1 - 0.9**step)) / (np.sqrt(squares[k] / (1 - 0.99**step)) + 1e-6)
    return Linear(float(values[2]), values[0] * scale, values[1])


@dataclass
class Chain:
    """Categories in order with a model for each."""

    categories: Sequence[str]
    models: list[Linear] = field(default_factory=list)

    def odds(self, words: Words) -> np.ndarray:
        out = np.zeros((words.count, 0))
        for model in self.models:
            out = np.column_stack([out, np.clip(model.odds(words, out), -10, 10)])
        return out

    def fit(self, words: Words, labels: np.ndarray, folds: int = 3) -> Chain:
        seen, fold = np.zeros((words.count, 0)), np.arange(words.count) % folds
        for k in range(len(self.categories)):
            apart = np.zeros(words.count)
            for number in range(folds) if k + 1 < len(self.categories) else ():
                rest, own = fold != number, fold == number
                apart[own] = fitted(words.only(rest), seen[rest], labels[rest, k]).odds(words.only(own), seen[own])
            self.models.append(fitted(words, seen, labels[:, k]))
            seen = np.column_stack([seen, np.clip(apart, -10, 10)])
        return self


def train(docs: DataFrame, labels: DataFrame, categories: Sequence[str] = ("quality", "toxic"), id_col: str = "doc_id",
          text_col: str = "text", sample: int = 10_000) -> Chain:
    """A chain trained on at most `sample` labelled documents, those with the smallest hashes of their ids.

    Rows with a null label or no document are left out. Without rows, or with one label only, a category gets the same
    probability for every text.
    """
    known = labels.select(F.col(id_col).alias("id"), *(F.col(c).cast("double").alias(f"label_{k}") for k, c in enumerate(categories))).dropna()
    # At most `sample` rows of a few numbers are broadcast.
    chosen = F.broadcast(known.orderBy(F.xxhash64("id"), *known.columns).limit(sample))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words.of(batch["text"])
            cuts = np.searchsorted(words.texts, np.arange(words.count + 1))
            classes = [words.classes[a:b].astype("<i4").tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays([batch["id"], *(batch[f"label_{k}"] for k in range(len(categories))), pa.array(classes, pa.binary())],
                                             ["id", *(f"label_{k}" for k in range(len(categories))), "classes"])

    schema = f"id {dict(texts.dtypes)['id']}, " + ", ".join(f"label_{k} double" for k in range(len(categories))) + ", classes binary"
    rows = sorted(texts.mapInArrow(features, schema).collect(), key=lambda row: (row["id"], bytes(row["classes"])))
    parts = [np.frombuffer(row["classes"], "<i4") for row in rows]
    words = Words(np.repeat(np.arange(len(rows)), [len(part) for part in parts]), np.concatenate([np.zeros(0, np.int32), *parts]).astype(np.int64), len(rows))
    return Chain(categories).fit(words, np.array([row[1:-1] for row in rows], float).reshape(len(rows), len(categories)))


def judged(docs: DataFrame, chain: Chain, text_col: str = "text", names: Sequence[str] | None = None) -> DataFrame:
    """docs with a column for each category of the chain: its probability. Null counts as empty.

    The columns are called p_<category> unless `names` are given, and replace those of docs with the same names.
    """
    names = list(names or (f"p_{category}" for category in chain.categories))
    kept = [name for name in docs.columns if name not in names]
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in hashing.portions(batch, text_col):
                chances = 1 / (1 + np.exp(-shared.value.odds(Words.of(rows[text_col]))))
                yield pa.RecordBatch.from_arrays([*(rows[name] for name in kept), *(pa.array(chances[:, k]) for k in range(len(names)))], [*kept, *names])

    schema = docs.select(*kept, *(F.lit(0.0).alias(name) for name in names)).schema
    return docs.select(*kept).mapInArrow(judge, schema)
