"""I-Match fingerprints: hashes of the terms that are neither too common nor too rare, under several random lexicons.

One hash over all such terms changes with any of them. So terms are also hashed under lexicons that keep a random half,
quarter and so on of them. Texts that share much then agree under some lexicons, and long and short texts alike.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from screenlake.llm.mixing import SPACE, once

#: Terms are told apart by class, so that the counts and the lexicon have a fixed size for any vocabulary.
CLASSES = 1 << 20
LEVELS, SERIES = 8, 8
WHOLE, PART = 16, 3


def classes(text: Column) -> Column:
    """The distinct classes of a text's terms: its words in lower case."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), SPACE)
    return F.array_distinct(F.transform(F.filter(words, lambda word: word != ""), lambda word: F.pmod(F.xxhash64(word), F.lit(CLASSES))))


def lexicon(docs: DataFrame, text_col: str = "text", rarest: float = 0.001, commonest: float = 0.2) -> Column:
    """The classes that between `rarest` and `commonest` of all documents hold, as a constant: an array of 64-bit sets.

    Every document counts. At most CLASSES numbers reach the driver, whatever the size of the corpus.
    """
    total = docs.count()
    counts = docs.select(F.explode(classes(F.col(text_col))).alias("class")).groupBy("class").count()
    band = counts.where(F.col("count").between(rarest * total, commonest * total))
    sets = band.groupBy(F.floor(F.col("class") / 64).alias("set")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("class") % 64).cast("int"))).alias("bits"))
    out = np.zeros(CLASSES // 64, np.int64)
    for row in sets.collect():
        out[row["set"]] = row["bits"]
    return F.split(F.lit(",".join(map(str, out.tolist()))), ",").cast("array<bigint>")


def fingerprint(text: Column, lexicon: Column) -> Column:
    """A text's fingerprint: a hash of its terms in the lexicon, then one for each random part of the lexicon.

    A part that holds none of the terms gives dots. A text without terms in the lexicon is told by all its terms. Equal
    texts have equal fingerprints, and null counts as empty.
    """
    held = lambda c: F.getbit(F.get(lexicon, F.floor(c / 64).cast("int")), (c % 64).cast("int")) == 1
    return once(F.array_sort(classes(text)), lambda own: once(F.filter(own, held), lambda kept: F.concat(
        digest(F.when(F.size(kept) == 0, own).otherwise(kept), WHOLE), parts(kept))))


def digest(terms: Column, size: int) -> Column:
    return F.right(F.lpad(F.lower(F.hex(F.xxhash64(terms))), 16, "0"), F.lit(size))


def parts(kept: Column) -> Column:
    """The hashes of the terms under each random part of the lexicon; each part of a series holds half of the one before."""
    state = lambda terms, out: F.struct(terms.alias("terms"), out.alias("out"))

    def halved(series: Column, before: Column, level: Column) -> Column:
        bit = lambda c: F.getbit(F.xxhash64(c, series), level) == 0
        told = lambda terms: F.when(F.size(terms) == 0, "." * PART).otherwise(digest(terms, PART))
        return once(F.filter(before["terms"], bit), lambda terms: state(terms, F.concat(before["out"], told(terms))))

    levels = F.sequence(F.lit(0), F.lit(LEVELS - 1))
    one = lambda series: F.aggregate(levels, state(kept, F.lit("")), lambda before, level: halved(series, before, level), lambda last: last["out"])
    return F.array_join(F.transform(F.sequence(F.lit(1), F.lit(SERIES)), one), "")


def likeness(one: Column, other: Column) -> Column:
    """From 0 to 1: among the parts of the lexicon that hold terms of either text, the share with equal hashes."""
    at = F.transform(F.sequence(F.lit(0), F.lit(LEVELS * SERIES - 1)), lambda k: k * PART + WHOLE + 1)
    held = F.filter(at, lambda k: (F.substr(one, k, F.lit(PART)) != "." * PART) | (F.substr(other, k, F.lit(PART)) != "." * PART))
    equal = F.filter(held, lambda k: F.substr(one, k, F.lit(PART)) == F.substr(other, k, F.lit(PART)))
    return F.when(one == other, 1.0).when(F.size(held) == 0, 0.0).otherwise(F.size(equal) / F.size(held))
