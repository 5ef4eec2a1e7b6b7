"""Restate stored closes on today's share basis, after splits and dividends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from screenlake.functions import date_from_vendor_ts, nan_to_null
from screenlake.operators.as_of import as_of
from screenlake.operators.bars import one_bar_per_day


def corporate_actions(landed: DataFrame, asset: DataFrame) -> DataFrame:
    """One row per asset and date with a ``split`` ratio or a ``dividend`` per share: the largest that was reported."""
    reported = landed.select("ticker", date_from_vendor_ts("ts").alias("date"), *(
        F.when(nan_to_null(name) > 0, F.col(name)).alias(action) for name, action in (("stock_splits", "split"), ("dividends", "dividend"))))
    known = reported.where("date IS NOT NULL AND (split IS NOT NULL OR dividend IS NOT NULL)")
    return (known.groupBy("ticker", "date").agg(F.max("split").alias("split"), F.max("dividend").alias("dividend"))
            .join(asset.select("ticker", "asset_id"), "ticker").groupBy("asset_id", "date").agg(F.max("split").alias("split"), F.max("dividend").alias("dividend")))


def restated_closes(prices: DataFrame, actions: DataFrame) -> DataFrame:
    """Each bar's close with ``factor``, the effect of all later actions on it, and ``adjusted_close``.

    A split divides earlier prices by its ratio; a dividend takes its share of the last close before it from them.  One
    that isn't below that close is ignored.
    """
    bars = one_bar_per_day(prices).select("asset_id", "date", "close_price")
    before = as_of(actions, bars, "asset_id", ["close_price"], strictly_before=True)
    # Closes under half a cent are stored as 0, and no dividend is below that, so nothing is divided by it.
    close = F.col("close_price").cast("double")
    left = F.when(F.col("dividend") < close, 1 - F.col("dividend") / close).otherwise(1.0)
    factors = (actions.join(before, ["asset_id", "date"])
               .select("asset_id", "date", (left / F.coalesce("split", F.lit(1.0))).alias("own")))
    later = Window.partitionBy("asset_id").orderBy(F.desc(F.unix_date("date"))).rangeBetween(Window.unboundedPreceding, -1)
    both = bars.withColumn("is_bar", F.lit(True)).unionByName(factors.withColumn("is_bar", F.lit(False)), allowMissingColumns=True)
    return (both.withColumn("factor", F.coalesce(F.product("own").over(later), F.lit(1.0))).where("is_bar")
            .select("asset_id", "date", "close_price", "factor", (F.col("close_price").cast("double") * F.col("factor")).alias("adjusted_close")))
