"""Match traded products to assets by the words of their names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def name_words(name: Column | str) -> Column:
    """The distinct words of a name in order: runs of letters and digits, in lower case."""
    words = F.regexp_extract_all(name, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return F.array_sort(F.array_distinct(F.transform(words, F.lower)))


def _rare_words(sets: DataFrame, counts: DataFrame, least: float) -> DataFrame:
    """Each word set with those of its rarest words of which a set as similar as ``least`` shares one or more.

    A set of n words shares at least ``least * n`` words with such a set.  It can miss only the others, so one of its
    n - least * n + 1 rarest is shared, whichever they are, as long as both sides rank words alike.
    """
    ranked = (sets.select("words", F.explode("words").alias("word")).join(counts, "word", "left")
              .groupBy("words").agg(F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word"))).alias("ranked")))
    shared = F.ceil(F.size("words") * F.lit(least) - 1e-9)
    return ranked.select("words", F.explode(F.slice("ranked.word", F.lit(1), (F.size("words") - shared + 1).cast("int"))).alias("word"))


def similar_names(left: DataFrame, right: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs of word sets (``left_words``, ``right_words``) that share a part of all their words, and ``similarity``.

    Both sides hold distinct, non-empty word sets in ``words``.  Only sets that share a rare word are compared.
    """
    counts = right.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    sides = [_rare_words(side, counts, least).withColumnRenamed("words", name) for side, name in ((left, "left_words"), (right, "right_words"))]
    pairs = sides[0].join(sides[1], "word").select("left_words", "right_words").distinct()
    shared = F.size(F.array_intersect("left_words", "right_words"))
    similarity = shared / (F.size("left_words") + F.size("right_words") - shared)
    return pairs.withColumn("similarity", similarity).where(F.col("similarity") >= least)


def asset_match_suggestions(exports: DataFrame, asset: DataFrame, least: float = 0.5) -> DataFrame:
    """For each traded ISIN that no asset has: the assets whose names are most like any of its product names.

    All assets at the highest similarity are listed, if it is at least ``least``; ``n_trades`` counts the ISIN's export
    rows.  Names without words match nothing.
    """
    known = asset.where(F.col("isin").isNotNull()).select("isin").distinct()
    products = (exports.where(F.col("isin").isNotNull()).groupBy("isin", "product").agg(F.count(F.lit(1)).alias("n"))
                .join(known, "isin", "left_anti"))
    trades = products.groupBy("isin").agg(F.sum("n").alias("n_trades"))
    traded = products.select("isin", name_words("product").alias("words")).where("size(words) > 0").distinct()
    named = asset.select("asset_id", name_words("name").alias("words")).where("size(words) > 0")
    pairs = similar_names(traded.select("words").distinct(), named.select("words").distinct(), least)
    matches = traded.withColumnRenamed("words", "left_words").join(pairs, "left_words")
    best = matches.groupBy("isin").agg(F.max("similarity").alias("similarity"))
    return (matches.join(best, ["isin", "similarity"]).select("isin", "similarity", F.col("right_words").alias("words")).distinct()
            .join(named, "words").join(trades, "isin").select("isin", "asset_id", "similarity", "n_trades").distinct())
