"""Staged bar files: one CSV with a header per ticker, close before open.

Writes use one folder per ticker with dynamic partition overwrite, so a write
replaces the files of the tickers it contains and leaves every other ticker's
file alone.  The reader takes files by a name pattern (``staging_*.csv`` by
default), reads columns by position and treats ``NULL`` as a null token.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from screenlake.schemas import PRICE, STAGED_BARS_TEXT
from screenlake.sources.snapshot_csv import KEEP_SPACES

STAGED_COLUMNS = [f.name for f in STAGED_BARS_TEXT.fields]
TICKER_FOLDER = "staged_ticker"


def write_staged_bars(rows: DataFrame, staged_dir: str) -> None:
    """Write staged rows as ``<dir>/staged_ticker=<ticker>/part-*.csv``, one file per ticker.

    Each file keeps all seven columns, the ticker included, in staging order, with
    that ticker's rows by date.  Only the tickers present are replaced.
    """
    (rows.select(*STAGED_COLUMNS, F.col("ticker").alias(TICKER_FOLDER))
     .repartition(TICKER_FOLDER).sortWithinPartitions(TICKER_FOLDER, "date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("header", True).options(**KEEP_SPACES).partitionBy(TICKER_FOLDER).csv(staged_dir))


STAGED_FOLDER_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("close_price", T.DoubleType()),
    T.StructField("open_price", T.DoubleType()),
    T.StructField("high_price", T.DoubleType()),
    T.StructField("low_price", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("ticker", T.StringType()),
    T.StructField(TICKER_FOLDER, T.StringType()),
])


def read_staged_folders(spark: SparkSession, staged_dir: str) -> DataFrame:
    """Read back what ``write_staged_bars`` wrote, values as written (doubles)."""
    return (spark.read.schema(STAGED_FOLDER_SCHEMA).option("header", True).csv(staged_dir)
            .select(*STAGED_COLUMNS))


def whole_number(name: str) -> Column:
    """A number's text as bigint; a fractional or unreadable one gives NULL."""
    exact = F.col(name).try_cast(T.DecimalType(38, 9))
    return F.when(exact == F.floor(exact), exact.try_cast(T.LongType()))


def _staged_text(spark: SparkSession, path: str, file_pattern: str) -> DataFrame:
    return (spark.read.schema(STAGED_BARS_TEXT).option("header", True).option("nullValue", "NULL")
            .option("pathGlobFilter", file_pattern).option("recursiveFileLookup", True).csv(path))


def read_staged_as_landed(spark: SparkSession, path: str, file_pattern: str = "staging_*.csv") -> DataFrame:
    """Staged bar files in the shape of landed vendor bars, unrounded and with no landing time."""
    number = {c: F.col(f"{c}_price").try_cast(T.DoubleType()) for c in ("open", "high", "low", "close")}
    return _staged_text(spark, path, file_pattern).select(
        F.col("date").alias("ts"), *[c.alias(name) for name, c in number.items()],
        F.col("volume").try_cast(T.DoubleType()).alias("volume"), "ticker",
        F.lit(None).cast(T.TimestampNTZType()).alias("landed_at"))


def read_staged_bars(spark: SparkSession, path: str, file_pattern: str = "staging_*.csv",
                     scale: int = 2) -> DataFrame:
    """Read staged bar files matching ``file_pattern`` into the staging types.

    Header skipped, columns by position, ``NULL`` read as NULL.  Prices become
    ``decimal(10, scale)`` rounded half away from zero from the written text;
    volume becomes bigint, or NULL when it has a fractional part.
    """
    raw = _staged_text(spark, path, file_pattern)
    price = T.DecimalType(PRICE.precision, scale)
    return raw.select(
        F.col("date").try_cast(T.DateType()).alias("date"),
        *[F.col(c).try_cast(price).alias(c) for c in ["close_price", "open_price", "high_price", "low_price"]],
        whole_number("volume").alias("volume"),
        F.col("ticker"))
