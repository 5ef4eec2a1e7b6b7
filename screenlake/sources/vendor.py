"""Landed vendor data: history files and batches of raw bars."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from screenlake.functions import nan_to_null
from screenlake.schemas import VENDOR_FILE_LEADING

# Landed history files are named <ticker>_<yyyymmdd>.csv.
HISTORY_FILE_NAME = r"^(.*)_\d{8}\.csv$"


def decoded_file_name() -> Column:
    """The file's own name: Spark reports it percent-encoded, and a plus sign stands for itself."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def read_vendor_history_files(spark: SparkSession, path: str, name_pattern: str = HISTORY_FILE_NAME,
                              with_landing_time: bool = False) -> DataFrame:
    """Read landed history CSVs: the first six columns by position, the ticker from the file name.

    Empty fields and NaN read as NULL; columns after the sixth are ignored.
    ``with_landing_time`` adds ``landed_at``, the file's modification time, so
    the rows can feed a price load, which keeps the first landed bar per key.
    """
    raw = spark.read.schema(VENDOR_FILE_LEADING).option("header", True).option("mode", "PERMISSIVE").csv(path)
    ticker = F.regexp_extract(decoded_file_name(), name_pattern, 1)
    extra = ([F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at")]
             if with_landing_time else [])
    return raw.select(ticker.alias("ticker"), "ts", *[nan_to_null(c).alias(c) for c in
                                                      ["open", "high", "low", "close", "volume"]], *extra)


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Stack landed batches by column name, whatever their column order; duplicates are kept."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)


def read_landed_batches(spark: SparkSession, paths: Iterable[str], fmt: str = "parquet") -> DataFrame:
    """Read each landed folder and stack them by name (Parquet already maps columns by name)."""
    return union_batches(spark.read.format(fmt).load(p) for p in paths)
