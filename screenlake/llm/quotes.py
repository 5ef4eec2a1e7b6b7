"""Rebuild conversations from messages that quote each other, and drop the quotes.

A passage is a run of lines that start with equally many ">" marks. Its hash, over its words in lower case, leads to the
latest earlier message with the same own text, or else those of its paragraphs and lines to one that holds them.
Replies hang on the message that they quote most directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from screenlake.llm.storage import saved

#: Parts with fewer letters, such as a greeting, stand in many messages and count only where nothing else is found.
TELLING = 20


def own_text(text: Column) -> Column:
    """The lines without quote marks."""
    return F.regexp_replace(F.regexp_replace(text, r"(?m)^>[^\n]*+(?:\n|\z)", ""), r"\n++\z", "")


def digest(passage: Column) -> Column:
    """A number for a passage's words, whatever their case, marks and white space; null without words."""
    words = F.trim(F.regexp_replace(F.lower(F.regexp_replace(passage, r"(?m)^(?:> ?)++", "")), r"\s++", " "))
    return F.when(words != "", F.xxhash64(words))


def levels(text: Column) -> Column:
    """The different numbers of quote marks that lines start with."""
    marks = F.regexp_extract_all(text, F.lit("(?m)^((?:> ?)++)"), F.lit(1))
    return F.array_distinct(F.transform(marks, lambda found: F.length(F.regexp_replace(found, " ", ""))))


def quoted(text: Column, level: Column) -> Column:
    """The passages with `level` quote marks."""
    line = F.concat(F.lit("(?:> ?){"), level.cast("string"), F.lit(r"}+(?!>)[^\n]*+"))
    return F.regexp_extract_all(text, F.concat(F.lit("(?m)(^"), line, F.lit(r"(?:\n"), line, F.lit(")*+)")), F.lit(1))


def hashed(passage: Column, level: Column) -> Column:
    """Hashes of a passage as a whole and, if it has several lines, of its paragraphs and lines."""
    one = lambda text, whole: F.struct(level.alias("steps"), F.lit(whole).alias("whole"), F.length(text).alias("size"), digest(text).alias("hash"))
    parts = F.array_distinct(F.concat(F.split(passage, r"\n(?:[> \t]*+\n)++"), F.split(passage, r"\n")))
    split = F.transform(F.filter(parts, lambda part: part != passage), lambda part: one(part, False))
    return F.when(passage.contains("\n"), F.concat(F.array(one(passage, True)), split)).otherwise(F.array(one(passage, True)))


def linked(messages: DataFrame, range_rows: int = 100_000) -> DataFrame:
    """(id, parent, steps) of messages (id, text) that quote an earlier one; steps is the number of quote marks.

    Among the quoted messages found, the one with the fewest marks counts, then one quoted whole, then the one with the
    longest quoted part, then the latest. Messages are searched in ranges of ids, so a text that very many messages share
    is no single task's work.
    """
    text = F.col("text")
    own = messages.select("id", own_text(text).alias("text")).select("id", F.explode(hashed(text, F.lit(0))).alias("part"))
    passages = F.flatten(F.transform(levels(text), lambda level: F.flatten(F.transform(quoted(text, level), lambda passage: hashed(passage, level)))))
    quotes = messages.where(text.contains(">")).select("id", F.explode(passages).alias("part"))
    marked = saved(own.unionByName(quotes).select("id", "part.*").where("hash is not null and id is not null"), "passages")
    low, high, count = marked.agg(F.min("id"), F.max("id"), F.count("id")).first()
    width = max(1, ((high or 0) - (low or 0) + 1) * range_rows // max(count, range_rows))
    ranged = (marked.withColumn("range", F.floor(F.col("id") / width)).withColumn("holder", F.when(F.col("steps") == 0, F.col("id")))
              .withColumn("source", F.when(F.col("whole"), F.col("holder"))))
    earlier = Window.partitionBy("hash", "range").orderBy("id").rangeBetween(Window.unboundedPreceding, -1)
    near = ranged.select("id", "hash", "range", "steps", "whole", "size", F.max("source").over(earlier).alias("near"), F.max("holder").over(earlier).alias("near_part"))
    before = Window.partitionBy("hash").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    far = (ranged.groupBy("hash", "range").agg(F.max("source").alias("source"), F.max("holder").alias("holder"))
           .select("hash", "range", F.max("source").over(before).alias("far"), F.max("holder").over(before).alias("far_part")).where("far_part is not null"))
    found = (near.where("steps > 0").join(far, ["hash", "range"], "left").withColumn("exact", F.when(F.col("whole"), F.coalesce("near", "far")))
             .withColumn("parent", F.coalesce("exact", "near_part", "far_part")).where("parent is not null"))
    partial = F.col("exact").isNull()
    best = found.groupBy("id").agg(F.min(F.struct(
        (partial & (F.col("size") < TELLING)).alias("vague"), "steps", partial.alias("partial"), F.when(partial, -F.col("size")).alias("size"),
        (-F.col("parent")).alias("parent"))).alias("best"))
    return best.select("id", (-F.col("best.parent")).alias("parent"), "best.steps")


def conversations(messages: DataFrame, id_col: str = "message_id", text_col: str = "text", **settings) -> DataFrame:
    """Per message: conversation_id, depth, parent_id, its id and its text without quotes.

    conversation_id is the id of the message that the chain of quotes leads back to, and depth the number of steps from
    it; sorted by both and the id, messages stand in reply order. Messages that quote nothing known start a
    conversation. Null texts have a null text here. Rows that share an id share their place, and rows without an id
    stand alone. Other columns are ignored. `settings` are those of linked.
    """
    messages = messages.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    links = saved(linked(messages, **settings), "links")
    jumps = links.select("id", F.col("parent").alias("root"), F.col("steps").cast("long").alias("depth"))
    while True:
        # Every round doubles the part of the chain that a message looks back on.
        ahead = jumps.select(F.col("id").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"))
        longer = saved(jumps.join(ahead, "root", "left"), "jumps")
        jumps = longer.select("id", F.coalesce("next", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"))
        if longer.where("next is not null").isEmpty():
            break
    placed = jumps.join(links.select("id", "parent"), "id")
    return messages.join(placed, "id", "left").select(
        F.coalesce("root", "id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"),
        F.col("parent").alias("parent_id"), F.col("id").alias(id_col), own_text(F.col("text")).alias(text_col))
