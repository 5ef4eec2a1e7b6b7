"""Broker trade exports: parsing, checks with reasons, and asset resolution by ISIN.

Inputs are the 19 positional export columns (typed or as text) plus the owning
``account_id``.  The hot listing of an export may hold a large share of all
rows; nothing here groups by ISIN or asset, and the asset lookup is a small
dimension aggregated to one row per ISIN, so no key concentrates work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from screenlake.functions import canonical_time, day_first_date, nan_to_null, storage_decimal
from screenlake.operators.bars import asset_ids_by
from screenlake.schemas import FEE, PRICE, TRADE_VALUE

# Reasons a trade is not loaded, in the order they are checked.
TRADE_REJECT_REASONS = ("missing_value", "missing_fee", "invalid_date", "invalid_time",
                        "out_of_range", "unknown_isin")

ISIN_LENGTH = 12


def _double(c: str) -> Column:
    return nan_to_null(F.col(c).try_cast(T.DoubleType()))


def normalize_trades(export: DataFrame) -> DataFrame:
    """Export rows to (account_id, date, time, isin, quantity, price, value, fee).

    date is the day-first trade date (NULL when not a real date), time is
    ``HH:mm:ss`` (NULL when unreadable), fee is made positive; the ISIN keeps
    its spaces and the other values are unchanged.  Repeats are kept.
    """
    return export.select(
        F.col("account_id").cast(T.LongType()).alias("account_id"),
        day_first_date("trade_date").alias("date"),
        canonical_time("trade_time").alias("time"),
        F.col("isin"),
        F.col("quantity").try_cast(T.LongType()).alias("quantity"),
        F.col("price").try_cast(T.DoubleType()).alias("price"),
        F.col("value").try_cast(T.DoubleType()).alias("value"),
        F.abs(F.col("fee").try_cast(T.DoubleType())).alias("fee"),
    )


def check_trades(export: DataFrame, asset: DataFrame, fee_fill: float | None = None) -> DataFrame:
    """Parse, round and check every export row, attaching the ISIN's asset ids.

    Adds the stored forms (``price`` decimal(10,2), ``value`` decimal(12,2),
    ``fee`` decimal(6,2), ``quantity`` int, rounded half away from zero from the
    shortest decimal text), ``asset_ids`` and ``reason`` (NULL when accepted).
    One row per export row.  A trade without a fee is rejected unless
    ``fee_fill`` gives the fee to book for it.
    """
    n = export.select(
        F.col("account_id").cast(T.LongType()).alias("account_id"),
        F.col("order_id"), F.col("trade_date"), F.col("trade_time"), F.col("isin"),
        day_first_date("trade_date").alias("date"),
        canonical_time("trade_time").alias("time"),
        F.col("quantity").try_cast(T.LongType()).alias("_qty"),
        _double("price").alias("_price"), _double("value").alias("_value"),
        F.abs(_double("fee")).alias("_fee"),
    )
    if fee_fill is not None:
        n = n.withColumn("_fee", F.coalesce(F.col("_fee"), F.lit(abs(float(fee_fill)))))
    rounded = {
        "quantity": F.col("_qty").try_cast(T.IntegerType()),
        "price": storage_decimal("_price", PRICE.precision),
        "value": storage_decimal("_value", TRADE_VALUE.precision),
        "fee": storage_decimal("_fee", FEE.precision),
    }
    n = n.withColumns(rounded)
    missing = (F.col("trade_date").isNull() | F.col("trade_time").isNull() | F.col("isin").isNull()
               | F.col("_qty").isNull() | F.col("_price").isNull() | F.col("_value").isNull())
    out_of_range = (F.col("quantity").isNull() | F.col("price").isNull() | F.col("value").isNull()
                    | F.col("fee").isNull() | (F.length("isin") > ISIN_LENGTH))
    reason = (F.when(missing, F.lit("missing_value"))
              .when(F.col("_fee").isNull(), F.lit("missing_fee"))
              .when(F.col("date").isNull(), F.lit("invalid_date"))
              .when(F.col("time").isNull(), F.lit("invalid_time"))
              .when(out_of_range, F.lit("out_of_range")))
    checked = n.withColumn("reason", reason).join(asset_ids_by(asset, "isin"), "isin", "left")
    reason = F.coalesce(F.col("reason"), F.when(F.col("asset_ids").isNull(), F.lit("unknown_isin")))
    return checked.withColumn("reason", reason).drop("_qty", "_price", "_value", "_fee")


def trade_rejects(checked: DataFrame) -> DataFrame:
    """Rejected export rows with their reason; exact repeats are listed each time."""
    return (checked.where(F.col("reason").isNotNull())
            .select("account_id", "order_id", "trade_date", "trade_time", "isin", "reason"))


def accepted_trades(checked: DataFrame) -> DataFrame:
    """Accepted trades in stored form, one row per asset that holds the ISIN."""
    return (checked.where(F.col("reason").isNull())
            .select("date", "time", "quantity", "price", "value", "fee",
                    F.explode("asset_ids").alias("asset_id"), "account_id"))


def resolve_asset_by_isin(trades: DataFrame, asset: DataFrame) -> DataFrame:
    """Inner join parsed trades to assets on the exact ISIN; unknown ISINs drop out.

    A trade whose ISIN belongs to several assets yields one row per asset.
    """
    ids = asset.where(F.col("asset_id").isNotNull() & F.col("isin").isNotNull()).select("isin", "asset_id")
    return trades.join(ids, "isin").select(*trades.columns, "asset_id")
