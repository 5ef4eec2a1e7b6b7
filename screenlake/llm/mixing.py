"""Mix sources to target weights, in fixed-length blocks of words.

The words of a source lie end to end and are cut into blocks. Every output slot takes one block. Both the order of a
source's blocks and the places of its slots in the output come from keyed permutations of whole numbers, so slots are
drawn without a sort and every rerun gives the same mixture. The sources' counts in an output shard are a multinomial
draw, given that over all shards they add up to the targets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

from screenlake.llm.storage import free_name, saved

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def permuted(index: Column, size: Column, *key: Column, rounds: int = 16) -> Column:
    """A keyed permutation of 0 .. size - 1: each round swaps an index with its partner or leaves both in place."""

    def swap(at: Column, step: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(*key, step), size) - at, size)
        stay = F.xxhash64(step, F.greatest(at, partner), *key).bitwiseAND(F.lit(1)) == 0
        return F.when(stay, at).otherwise(partner)

    return F.aggregate(F.array(*(F.lit(k) for k in range(rounds))), index, swap)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """sizes (source, source_size) with number and target: the words that the mixture is to take from each source.

    Sources in code point order, null last, get the weights in turn and share `share` times all words by them. No target
    exceeds `most` times its source's size; what is over goes to the other sources by weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    known = (sizes.withColumn("number", place)
             .withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), F.pmod(F.col("number") - 1, F.lit(len(weights))) + 1))
             .withColumn("ceiling", F.col("source_size") * F.lit(float(most))))
    # Sources reach their ceilings in this order; the words that each weight unit gets are highest where that stops.
    upto = Window.orderBy(F.col("ceiling") / F.col("weight"), "number")
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * F.lit(float(share)) - F.sum("ceiling").over(upto) + F.col("ceiling"))
             / (F.sum("weight").over(everything) - F.sum("weight").over(upto) + F.col("weight")))
    return (known.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", "number", F.least("ceiling", F.col("level") * F.col("weight")).alias("target")))


def mixture(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", block: int = 64,
            shard_slots: int = 4096, seed: int = 7, **targets) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes (id, source, size, source_size, target) and the pieces that the mixture takes.

    A piece (id, shard, place, copy, first, n_words) is what one output slot takes of one document: n_words from word
    `first`. place orders the slots, and copy is 0 or 1 as a block is taken at most twice. Words are runs of characters
    other than ASCII white space; null has none. A document without words has no pieces. Rows that share an id are
    taken together. Extra columns are ignored. `targets` are those of source_targets.
    """
    sizes = saved(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                              F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    sources = saved(source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), **targets), "sources")
    named = sources.withColumnRenamed("source", "own")
    sized = sizes.join(named, F.col("source").eqNullSafe(F.col("own"))).drop("own")

    # Words before a document: those of earlier chunks of its source and those before it in its chunk.
    chunks = max(1, sizes.count() // 100_000)
    dealt = sized.where("size > 0").withColumn("chunk", F.pmod(F.xxhash64("id"), F.lit(chunks)))
    totals = dealt.groupBy("number", "chunk").agg(F.sum("size").alias("in_chunk"))
    earlier = totals.select("number", "chunk", (F.sum("in_chunk").over(Window.partitionBy("number").orderBy("chunk")) - F.col("in_chunk")).alias("earlier"))
    inside = Window.partitionBy("number", "chunk").orderBy("id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (dealt.withColumn("upto", F.sum("size").over(inside)).join(earlier, ["number", "chunk"])
              .withColumn("start", F.col("earlier") + F.col("upto") - F.col("size")).withColumn("end", F.col("earlier") + F.col("upto")))
    pieces = (placed.select("id", "number", "start", "end", F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((F.col("end") - 1) / block))).alias("block"))
              .select("id", "number", "block", (F.greatest("start", F.col("block") * block) - F.col("start")).alias("first"),
                      (F.least("end", (F.col("block") + 1) * block) - F.greatest("start", F.col("block") * block)).alias("n_words")))

    # A source's slots stand for its target; each range of 10,000 is one row until it is spread over the cluster.
    counted = (sources.where("source_size > 0").withColumn("blocks", F.ceil(F.col("source_size") / block))
               .withColumn("slots", F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("long")))
    numbered = (counted.withColumn("before", F.sum("slots").over(Window.orderBy("number")) - F.col("slots"))
                .withColumn("all_slots", F.sum("slots").over(Window.partitionBy())).where("slots > 0"))
    ranges = numbered.withColumn("from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, F.lit(10_000).cast("long"))))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = ranges.repartition(tasks, "number", "from").withColumn("slot", F.explode(F.sequence("from", F.least(F.col("from") + 9_999, F.col("slots") - 1))))
    drawn = slots.select("number", permuted(F.pmod("slot", "blocks"), F.col("blocks"), F.lit(seed), F.col("number")).alias("block"),
                         F.floor(F.col("slot") / F.col("blocks")).cast("int").alias("copy"),
                         permuted(F.col("before") + F.col("slot"), F.col("all_slots"), F.lit(seed)).alias("place"))
    # Both sides grow with the corpus, though the rows that the slots are made from look few: never broadcast them.
    taken = pieces.join(drawn.hint("merge"), ["number", "block"]).select(
        "id", F.floor(F.col("place") / shard_slots).alias("shard"), "place", "copy", "first", "n_words")
    return sized.select("id", "source", "size", "source_size", "target"), taken


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """docs as the mixture has them: a row for each copy of a document, with the words that are taken.

    A copy that is taken whole keeps its text; otherwise the taken words are joined by one space. Documents without
    taken words go. Other columns stay as they are. Rows that share an id but not a text are documents of their own.
    `settings` are those of mixture.
    """
    own, mix = free_name(docs, "mix_own"), free_name(docs, "mix")
    named = docs.withColumn(own, F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text")))
    _, taken = mixture(named, own, text_col, **settings)
    runs = taken.groupBy("id", "copy").agg(F.sort_array(F.collect_list(F.struct("first", "n_words"))).alias("runs"), F.sum("n_words").alias("words"))
    words = F.split(F.regexp_replace(F.col(text_col), rf"^{SPACE}|{SPACE}$", ""), SPACE)
    cut = lambda words: F.transform(f"{mix}.runs", lambda run: F.slice(words, (run["first"] + 1).cast("int"), run["n_words"].cast("int")))
    some = F.array_join(F.flatten(once(words, cut)), " ")
    joined = named.join(runs.select(F.col("id").alias(own), F.struct("runs", "words").alias(mix)), own)
    text = F.when(F.col(f"{mix}.words") == F.regexp_count(text_col, F.lit(WORD)), F.col(text_col)).otherwise(some)
    return joined.withColumn(text_col, text).select(*docs.columns)
