"""Find and collapse stretches of words that repeat with a period, such as a stuck phrase.

A run is a longest stretch with a period. The runs of a text follow from its Lyndon roots: for each word, the longest
Lyndon word that starts there, under an order of the words or under its reverse, is the root of a possible run. Its
period is extended both ways by common extensions, from the suffix trees of the text and of its reversal.

A run of four periods or more repeats some five words in a row. So hashes of such windows rule most words out first, and
trees are built only for stretches of repeated windows. A false match of hashes can only make a stretch longer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, types as T

from screenlake.llm import hashing
from screenlake.llm.suffix_trees import Extensions, SuffixTree

#: Periods and words that a run has at least.
PERIODS, WORDS = 4, 6
WINDOW = 5
RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


def runs(words: np.ndarray) -> np.ndarray:
    """The start, length and period of every run in a sequence of word numbers above 0, by start, then period."""
    size = len(words)
    tree = SuffixTree(words)
    tours = tree.tour(), tree.tour(descending=True)
    del tree
    forward, backward = Extensions(*tours[0]), Extensions(*SuffixTree(words[::-1]).tour())
    found = [np.zeros((0, 3), np.int64)]
    for order, _ in tours:
        ranks = np.empty(size + 1, np.int64)
        ranks[order] = np.arange(size + 1)
        starts, nexts = np.arange(size), next_smaller(ranks.tolist())
        periods = nexts - starts
        ends = nexts + forward.common(starts, nexts)
        # Suffix size - k of the reversal reads back from word k - 1; at word 0 it is the empty one.
        begins = starts - backward.common(size - starts, size - nexts)
        some = ends - begins >= np.maximum(WORDS, PERIODS * periods)
        found.append(np.column_stack([begins, ends - begins, periods])[some])
    every = np.unique(np.concatenate(found), axis=0)
    return every[np.lexsort((every[:, 2], every[:, 0]))]


def next_smaller(ranks: list[int]) -> np.ndarray:
    """For each place but the last, the next one with a smaller rank. The last has the smallest."""
    found, waiting = [0] * len(ranks), []
    for at, rank in enumerate(ranks):
        while waiting and ranks[waiting[-1]] > rank:
            found[waiting.pop()] = at
        waiting.append(at)
    return np.array(found[:-1], np.int64)


def repeated_stretches(found: hashing.Words) -> Iterator[tuple[int, int]]:
    """First and last + 1 word of each longest stretch covered by windows that occur twice in one row."""
    hashes, starts = hashing.windows(found, WINDOW)
    hashes = hashing.mixed(hashes + found.rows[starts].astype(np.uint64))
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    twice = np.zeros(len(hashes), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    begins = np.sort(starts[twice])
    # Windows that only touch can't share a run: its own windows start at every word.
    new = np.flatnonzero((np.diff(begins) >= WINDOW) | (np.diff(found.rows[begins]) != 0)) + 1
    if len(begins):
        yield from zip(begins[np.concatenate([[0], new])].tolist(), (begins[np.concatenate([new - 1, [len(begins) - 1]])] + WINDOW).tolist())


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, its text with each run cut to one period, and the runs by start, then period.

    Words are runs of characters other than ASCII white space, numbered from 0; those left are joined by one space. A run
    is a stretch of at least 4 periods and 6 words that neither neighbour extends. Each word goes that some run holds
    after its first period. A null or empty text gives an empty one without runs. Rows with equal or null ids stay apart.
    Other columns are ignored. Memory grows with the longest stretch of repeated words in one text.
    """
    schema = T.StructType([docs.schema[id_col], T.StructField("text", T.StringType()), T.StructField("runs", T.ArrayType(RUN))])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashing.portions(batch, text_col):
                data, offsets = hashing.utf8(part[text_col])
                found = hashing.words(data, offsets)
                firsts = np.searchsorted(found.rows, np.arange(len(part) + 1))
                own: list[list[np.ndarray]] = [[] for _ in range(len(part))]
                for begin, end in repeated_stretches(found):
                    row = int(found.rows[begin])
                    spelled = [data[a:b].tobytes() for a, b in zip(found.starts[begin:end], found.ends[begin:end])]
                    numbers = {word: k for k, word in enumerate(dict.fromkeys(spelled), 1)}
                    some = runs(np.array([numbers[word] for word in spelled], np.int64))
                    if len(some):
                        own[row].append(some + [begin - firsts[row], 0, 0])
                texts, listed = [], []
                for row, some in enumerate(own):
                    words = data[offsets[row] : offsets[row + 1]].tobytes().split()
                    every = np.concatenate(some) if some else np.zeros((0, 3), np.int64)
                    if some:
                        gone = hashing.covered(every[:, 0] + every[:, 2], every[:, 0] + every[:, 1], len(words))
                        words = [word for word, out in zip(words, gone.tolist()) if not out]
                    texts.append(b" ".join(words))
                    listed.append([dict(zip(RUN.names, run)) for run in every.tolist()])
                yield pa.RecordBatch.from_arrays(
                    [part[id_col], pa.array(texts, pa.binary()).cast(pa.string()),
                     pa.array(listed, pa.list_(pa.struct([(name, pa.int64()) for name in RUN.names])))], schema.fieldNames())

    return docs.select(id_col, text_col).mapInArrow(collapse, schema)
