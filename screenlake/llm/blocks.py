"""Work on a corpus in blocks, with hashes exchanged between blocks in packed form.

Grouping every window of a corpus by its hash would shuffle one row per word. Here each block sends its sorted distinct
hashes to the buckets of the hash space as byte strings, and each bucket answers every block. A passage that fills a
third of the corpus arrives once per block, so no bucket grows with the number of copies.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F


def plan_blocks(docs: DataFrame, id_col: str, text_col: str, block_bytes: int) -> tuple[Column, int]:
    """A column with each row's block number and the number of blocks; blocks ascend with the id and nulls come last.

    Blocks hold about equally many rows and block_bytes of text on average. The driver keeps one boundary per block.
    """
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    count = max(1, math.ceil(total / block_bytes))
    shares = [k / count for k in range(1, count)]
    bounds = (docs.agg(F.percentile_approx(id_col, F.lit(shares), F.lit(max(10_000, 20 * count)))).first()[0] or []) if shares else []
    edges = np.unique(np.array(bounds, np.int64))

    @F.pandas_udf("long")
    def block_of(ids: pd.Series) -> pd.Series:
        known = ids.notna().to_numpy()
        blocks = np.full(len(ids), len(edges), np.int64)
        blocks[known] = np.searchsorted(edges, ids[known].to_numpy(np.int64), "left")
        return pd.Series(blocks)

    return (block_of(id_col) if len(edges) else F.lit(0).cast("long")), len(edges) + 1


def buckets_of(sorted_hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Positions that cut sorted hashes into equal ranges of the hash space: buckets + 1 of them."""
    edges = np.array([(k << 64) // buckets for k in range(1, buckets)], np.uint64)
    return np.concatenate([[0], np.searchsorted(sorted_hashes, edges, "left"), [len(sorted_hashes)]])


def unpack(values, kind) -> list[np.ndarray]:
    return [np.frombuffer(value.as_py() if hasattr(value, "as_py") else value, kind) for value in values]
