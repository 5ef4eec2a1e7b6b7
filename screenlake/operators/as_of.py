"""As-of lookups: the latest known state of a series at given dates, without a range join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def as_of(asked: DataFrame, history: DataFrame, key: str, values: list[str], strictly_before: bool = False) -> DataFrame:
    """For each distinct (key, date) in ``asked``: ``known_date`` and ``values`` of the latest history row by then.

    ``history`` holds one row per (key, date).  All are NULL if it has no row on or before the date, or strictly before
    it if asked so.  Dates are asked once however many rows want them, so a window holds at most two rows per
    (key, date), and the caller's join on key and date spreads a busy key over its dates.
    """
    dates = asked.select(key, "date").distinct()
    states = history.select(key, "date", F.struct(F.col("date").alias("known_date"), *values).alias("state"))
    until = Window.partitionBy(key).orderBy(F.unix_date("date")).rangeBetween(Window.unboundedPreceding, -1 if strictly_before else 0)
    both = states.withColumn("asked", F.lit(False)).unionByName(dates.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    found = both.withColumn("latest", F.last("state", ignorenulls=True).over(until)).where("asked")
    return found.select(key, "date", "latest.*")
