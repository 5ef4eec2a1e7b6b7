"""Indicator snapshot CSV: one file with a header, overwritten by each run.

Columns are date, sma_5, sma_10, rsi and ticker, with an optional trailing
asset_id.  Missing values may arrive as empty fields, ``NULL``
or ``NaN``; all three read back as NULL, never NaN, so no screen can match them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from screenlake.functions import nan_to_null
from screenlake.schemas import SNAPSHOT_FILE_COLUMNS, SNAPSHOT_FILE_TEXT


# Spark's CSV writer trims text by default; tickers and codes must keep their spaces.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_snapshot_csv(snapshot: DataFrame, path: str, with_asset_id: bool = True) -> None:
    """Replace the snapshot file at ``path`` with one CSV part file, with a header.

    ``repartition(1)`` (not ``coalesce``) keeps the upstream windows parallel;
    only the final write runs in one task, and a snapshot has one row per asset.
    Doubles are written as round-trip text and NULLs as empty fields.
    """
    cols = SNAPSHOT_FILE_COLUMNS if with_asset_id else SNAPSHOT_FILE_COLUMNS[:-1]
    (snapshot.select(*cols).repartition(1)
     .write.mode("overwrite").option("header", True).options(**KEEP_SPACES).csv(path))


def _double(c: str):
    return nan_to_null(F.col(c).try_cast(T.DoubleType()))


def read_snapshot_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot CSV by position into (date, sma_5, sma_10, rsi, ticker, asset_id) doubles.

    Empty, ``NULL`` and ``NaN`` fields all become NULL.  A file without the
    trailing asset_id column reads it as NULL.
    """
    raw = spark.read.schema(SNAPSHOT_FILE_TEXT).option("header", True).csv(path)
    return raw.select(
        F.col("date").try_cast(T.DateType()).alias("date"),
        _double("sma_5").alias("sma_5"), _double("sma_10").alias("sma_10"), _double("rsi").alias("rsi"),
        F.col("ticker"), F.col("asset_id").try_cast(T.LongType()).alias("asset_id"))
