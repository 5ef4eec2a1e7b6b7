"""Prepare a training corpus: judge, deduplicate, decontaminate, mix and tokenize a folder's documents, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from screenlake.llm import decontamination, jaccard_join, mixing, toxicity
from screenlake.llm.queries import table, token_stream
from screenlake.llm.storage import free_name, saved


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier chain doesn't hold for toxic."""
    chain = toxicity.train(docs, table(spark, data_dir, "labels"))
    names = [free_name(docs, f"p_{category}") for category in chain.categories]
    return toxicity.judged(docs, chain, names=names).where(F.col(names[-1]) < 0.5).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of texts that share four fifths of their 5-word shingles: one with the smallest id."""
    # Rows may share an id or have none, so the text's hash tells them apart.
    row = free_name(docs, "row")
    marked = docs.withColumn(row, F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", F.xxhash64("text").alias("text")))
    groups = saved(jaccard_join.similar_groups(marked.select(row, "text"), row, shingle=5, similarity=0.8), "groups")
    kept = marked.join(groups.where(F.col(row) != F.col("component_id")).select(row).distinct(), row, "left_anti")
    repeated = groups.where((F.col("n_shingles") > 0) & (F.col(row) == F.col("component_id"))).groupBy(row).count().where("count > 1").select(row)
    if not repeated.isEmpty():
        once = kept.join(repeated, row, "left_semi").dropDuplicates([row])
        kept = kept.join(repeated, row, "left_anti").unionByName(once)
    return kept.select(*docs.columns)


def without_test_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which passages of the benchmark make up less than a twentieth."""
    return decontamination.remove_test_items(docs, table(spark, data_dir, "benchmark"))


def to_target_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mixture of all sources: documents as far as it takes them, with a second row for what it takes twice."""
    return mixing.mixed_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def to_token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files of the documents, and each document's place, size and checksum in them."""
    return token_stream(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("decontamination", without_test_items),
    ("source mixing", to_target_weights),
    ("token files", to_token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents. Each stage's result is written before the next one reads it."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
