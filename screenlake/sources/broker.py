"""Broker trade export files: 19 positional text columns, one file per account.

Only positions matter: the header is skipped whatever its names.  A file whose
lines have more or fewer than 19 fields fails the read instead of loading
partly.  CSV column pruning is switched off for the session because, with it
on, Spark parses only the columns a query uses and cannot see the width.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from screenlake.schemas import BROKER_EXPORT_COLUMNS, BROKER_EXPORT_TEXT

EXPORT_WIDTH = len(BROKER_EXPORT_COLUMNS)


# The account of an export: the digits naming its file, or an ``account_id=<n>`` folder above it.
ACCOUNT_IN_PATH = r"(?:account_id=(\d+)/[^/]*|/(\d+)\.csv)$"


def account_from_path(path_col: str = "_metadata.file_path", pattern: str = ACCOUNT_IN_PATH):
    """The account id encoded in a file path, as bigint."""
    path = F.col(path_col)
    return F.coalesce(F.nullif(F.regexp_extract(path, pattern, 1), F.lit("")),
                      F.nullif(F.regexp_extract(path, pattern, 2), F.lit(""))).try_cast("bigint")


def read_broker_exports(spark: SparkSession, path: str, account_pattern: str = ACCOUNT_IN_PATH) -> DataFrame:
    """Read export CSVs as text; ``account_id`` is taken from each file's name or folder.

    Fields are quoted the standard way (a quote inside a quoted field is doubled).
    Empty fields are NULL and quoting is removed; other text is kept exactly.
    """
    raw = (spark.read.schema(BROKER_EXPORT_TEXT).option("header", True).option("escape", '"').option("mode", "FAILFAST")
           .option("enforceSchema", True).option("columnPruning", False).csv(path))
    return raw.select(account_from_path(pattern=account_pattern).alias("account_id"), *BROKER_EXPORT_COLUMNS)
