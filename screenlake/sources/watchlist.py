"""Watchlist files: one multi-line JSON document ``{"tickers": [...]}`` per watchlist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from screenlake.schemas import WATCHLIST_FILE


def read_watchlist_files(spark: SparkSession, path: str, id_pattern: str = r"(\d+)") -> DataFrame:
    """Read watchlist JSON files with an explicit schema; ``watchlist_id`` comes from the file name."""
    raw = spark.read.schema(WATCHLIST_FILE).option("multiLine", True).json(path)
    wid = F.regexp_extract(F.col("_metadata.file_name"), id_pattern, 1).try_cast("bigint")
    return raw.select(wid.alias("watchlist_id"), "tickers")
