"""Corpus jobs over a folder of tables: each takes the session and the folder and returns the result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from screenlake.llm import (
    alignment, byte_pairs, decontamination, jaccard_join, mixing, periodic_runs, phrase_dedup, pseudonyms,
    repeated_bytes as long_repeats, token_files, toxicity,
)
from screenlake.llm.storage import new_folder


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those removed as repeated passages of 13 words or more, and a digest of the rest."""
    cleaned = phrase_dedup.remove_repeated_phrases(table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its bytes, those removed as repeated strings of 400 bytes or more, and a digest of the rest."""
    cleaned = long_repeats.remove_repeated_bytes(table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the size of its set of 3-word shingles and the group it forms with documents at least 90 % alike."""
    return jaccard_join.similar_groups(table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those that test items cover, the items, and whether they make up a twentieth or more."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_test_items(docs, table(spark, data_dir, "benchmark"))
    hits, words = decontamination.hit_words(), F.col("overlap.n_words")
    return found.select(
        "doc_id", words.alias("n_words"), hits.alias("n_hit"), F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("overlap.items"), ","), 256).alias("items_sha256"),
        decontamination.contaminated(share=0.05).alias("contaminated"))


def token_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and read them back: each document's place, size and checksum in the stream."""
    return token_stream(table(spark, data_dir, "documents"))


def token_stream(docs: DataFrame) -> DataFrame:
    """The places, sizes and checksums of docs in new token files in the shared folder."""
    path = new_folder(docs.sparkSession, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(docs, path, tokenizer, end_id=2, words_apart=True)
    return token_files.read_token_files(docs.sparkSession, path).select(
        "doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mixture takes from it."""
    sizes, taken = mixing.mixture(table(spark, data_dir, "documents"))
    counts = taken.groupBy("id").agg(F.sum("n_words").alias("taken"))
    return sizes.join(counts, "id", "left").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the chances that it is of good quality and that it is toxic, and whether it counts as toxic."""
    docs = table(spark, data_dir, "documents")
    chain = toxicity.train(docs, table(spark, data_dir, "labels"))
    return toxicity.judged(docs.select("doc_id", "text"), chain).select("doc_id", "p_quality", "p_toxic", (F.col("p_toxic") >= 0.5).alias("toxic"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its text with pseudonyms for personal numbers, dates and addresses, and how many there are."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymised(docs, os.environ.get("PSEUDONYM_KEY", "not a secret"))


def collapsed_texts(docs: DataFrame) -> DataFrame:
    """Per document: its runs of repeated phrases, the longest of them, and digests of all runs and of the text without repeats."""
    found = periodic_runs.collapse_runs(docs)
    longest = F.element_at(F.array_sort(F.transform("runs", lambda run: F.struct(-run.length, run.start, run.period))), 1)
    lines = F.transform("runs", lambda run: F.concat_ws(",", run.start, run.length, run.period))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.when(F.size("runs") > 0, longest).alias("longest"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", "longest.start", (-F.col("longest.col1")).alias("length"), "longest.period",
        F.expr("1000 * -longest.col1 div longest.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its tokens under a byte-level and a sentencepiece vocabulary, and how they align."""
    folder = os.environ["TOKENIZER_DIR"]
    found = alignment.alignments(table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))


def byte_level_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the number of its byte-level tokens, and digests of their ids and of the bytes they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = byte_pairs.encoded(table(spark, data_dir, "documents"), ranks, with_bytes=True)
    return found.select(
        "doc_id", F.expr("octet_length(tokens) div 4").alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"))
