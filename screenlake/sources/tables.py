"""Stored fact tables: Parquet folders by default, catalog tables in buckets, or JDBC tables.

The fact tables are append-only.  ``append_rows`` adds files (or inserts rows)
and never rewrites what is there; callers materialise the rows to append first,
because a lazy anti-join against the same table would see its own output.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class JdbcTable:
    """A table reached through JDBC; ``partition_column`` enables parallel reads."""
    url: str
    table: str
    properties: dict = field(default_factory=dict)
    partition_column: str | None = None
    lower_bound: int | None = None
    upper_bound: int | None = None
    num_partitions: int | None = None


@dataclass(frozen=True)
class BucketedTable:
    """A catalog table in partitions by month, each in buckets by the key that loads look up.

    A load then reads only the months its batch touches, and its anti-join moves the batch to the buckets and leaves the
    stored rows where they are.  ``buckets`` should be no less than ``spark.sql.shuffle.partitions``, or Spark may move
    both sides.  ``path`` sets the folder; without it the table lies in the warehouse.
    """
    name: str
    key: tuple[str, ...]
    buckets: int = 200
    path: str | None = None


Location = str | BucketedTable | JdbcTable


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a warehouse folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read the named Parquet table of a warehouse folder."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_stored(spark: SparkSession, location: Location, schema: StructType | None = None) -> DataFrame:
    """Read a stored table from a Parquet folder or a JDBC table."""
    if isinstance(location, JdbcTable):
        reader = spark.read.format("jdbc").option("url", location.url).option("dbtable", location.table)
        for k, v in location.properties.items():
            reader = reader.option(k, v)
        if location.partition_column:
            reader = (reader.option("partitionColumn", location.partition_column)
                      .option("lowerBound", location.lower_bound).option("upperBound", location.upper_bound)
                      .option("numPartitions", location.num_partitions))
        return reader.load()
    if isinstance(location, BucketedTable):
        return spark.table(location.name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(location)


def append_rows(df: DataFrame, location: Location, batch_size: int = 10000) -> None:
    """Append rows to a stored table without touching the rows already there."""
    if isinstance(location, JdbcTable):
        writer = (df.write.mode("append").format("jdbc").option("url", location.url)
                  .option("dbtable", location.table).option("batchsize", batch_size))
        for k, v in location.properties.items():
            writer = writer.option(k, v)
        writer.save()
        return
    if isinstance(location, BucketedTable):
        # One task per bucket and month, so that an append adds one file to each bucket it touches.
        rows = df.withColumn("month", F.trunc("date", "month")).repartition(location.buckets, *location.key)
        writer = rows.write.mode("append").partitionBy("month").bucketBy(location.buckets, *location.key).sortBy(*location.key)
        (writer.option("path", location.path) if location.path else writer).saveAsTable(location.name)
        return
    df.write.mode("append").parquet(location)


def copy_table(df: DataFrame, location: Location) -> Location:
    """Write a DataFrame as a new stored table (fails if the Parquet folder exists)."""
    if not isinstance(location, str):
        append_rows(df, location)
    else:
        df.write.mode("errorifexists").parquet(location)
    return location


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a path exists on the cluster file system (a listing; no data is read)."""
    try:
        spark.read.format("text").load(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def stored_price_scan(prices: DataFrame) -> DataFrame:
    """Date and close of every stored price row that has an asset id (repeats kept)."""
    return prices.where(prices.asset_id.isNotNull()).select("asset_id", "date", "close_price")
