"""Find what daily loads missed: trading days without a bar, and trades booked too often or too rarely."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from screenlake.operators.loads import TRADE_MATCH_KEY


def price_gaps(prices: DataFrame, asset: DataFrame) -> DataFrame:
    """Each run of trading days on which an asset has no bar, from its own first bar on, to fetch again.

    An exchange trades on every date on which any of its assets has a bar; an asset's exchange is the part of its ticker
    after the last dot, if any.  Trading days are numbered, so a gap shows between the numbers of two neighbouring bars
    and no grid of assets and days is needed.  ``still_missing`` tells that no later bar ended the run.
    """
    exchange = F.when(F.col("ticker").contains("."), F.substring_index("ticker", ".", -1)).otherwise("")
    bars = prices.select("asset_id", "date").distinct().join(asset.select("asset_id", exchange.alias("exchange")), "asset_id")
    in_order = Window.partitionBy("exchange").orderBy("date")
    days = bars.select("exchange", "date").distinct().withColumn("day", F.row_number().over(in_order))
    latest = days.groupBy("exchange").agg(F.max("day").alias("latest"))
    own = Window.partitionBy("asset_id").orderBy("day")
    after = F.lead("day").over(own)
    gaps = (bars.join(days, ["exchange", "date"]).join(latest, "exchange")
            .select("asset_id", "exchange", (F.col("day") + 1).alias("first"), (F.coalesce(after, F.col("latest") + 1) - 1).alias("last"),
                    after.isNull().alias("still_missing"))
            .where("first <= last"))
    for end in ("first", "last"):
        gaps = gaps.join(days.select("exchange", F.col("day").alias(end), F.col("date").alias(f"{end}_date")), ["exchange", end])
    return gaps.select("asset_id", "first_date", "last_date", (F.col("last") - F.col("first") + 1).cast("long").alias("n_days"), "still_missing")


def reconcile_trades(checked: DataFrame, booked: DataFrame) -> DataFrame:
    """Trades that the exports and the booked table hold in different numbers, equal rows counting one by one.

    ``checked`` are export rows with their reject reason; a trade whose ISIN no asset has takes part too.  Each account
    is compared from its first exported to its last booked trade.  Equal trades meet in one group, so repeats are added up
    before they move.
    """
    exported = checked.where("reason IS NULL OR reason = 'unknown_isin'").select(*TRADE_MATCH_KEY)
    booked = booked.select(*TRADE_MATCH_KEY)
    begins = exported.groupBy("account_id").agg(F.min("date").alias("begin"))
    ends = booked.groupBy("account_id").agg(F.max("date").alias("end"))
    both = exported.withColumn("side", F.lit("exported")).unionByName(booked.withColumn("side", F.lit("booked")))
    counts = both.groupBy(*TRADE_MATCH_KEY).agg(*(F.count_if(F.col("side") == side).alias(f"n_{side}") for side in ("exported", "booked")))
    return (counts.where("n_exported != n_booked").join(begins, "account_id").join(ends, "account_id")
            .where(F.col("date").between(F.col("begin"), F.col("end"))).drop("begin", "end"))
