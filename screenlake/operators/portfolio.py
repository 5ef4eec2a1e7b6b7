"""What accounts held at each month's end and what it was worth, and whether their trades followed the signals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from screenlake.operators.as_of import as_of
from screenlake.operators.bars import stored_bars
from screenlake.operators.signals import OVERBOUGHT_ABOVE, OVERSOLD_BELOW


def trade_signal_review(trades: DataFrame, series: DataFrame) -> DataFrame:
    """Each trade with the RSI signal known that morning, from the asset's last bar before the trade's date.

    ``series`` are indicator rows, one per asset and date.  The last bar counts however old it is, and also if it has no
    RSI.  ``followed`` tells whether a trade went the way the signal advised, NULL without advice or quantity.
    """
    known = as_of(trades, series, "asset_id", ["rsi"], strictly_before=True).withColumnRenamed("known_date", "signal_date")
    advice = F.when(F.col("rsi") < OVERSOLD_BELOW, "buy").when(F.col("rsi") > OVERBOUGHT_ABOVE, "sell").otherwise("none")
    followed = F.when((F.col("advice") != "none") & (F.col("quantity") != 0), (F.col("advice") == "buy") == (F.col("quantity") > 0))
    return trades.join(known, ["asset_id", "date"], "left").withColumn("advice", advice).select(
        "account_id", "asset_id", "date", "time", "quantity", "price", "signal_date", "rsi", "advice", followed.alias("followed"))


def month_ends(prices: DataFrame) -> list[dt.date]:
    """The last date with prices in each month, in order."""
    latest = prices.groupBy(F.trunc("date", "month")).agg(F.max("date").alias("latest"))
    return sorted(row.latest for row in latest.collect() if row.latest)


def month_values(trades: DataFrame, prices: DataFrame, asset: DataFrame) -> DataFrame:
    """The value of each account's holdings at every month's end, by currency.

    Trades add up to one change per account, asset and month.  A position then holds until the next change, so only
    months in which something is held become rows.  Its price is the latest stored close by then, however old.
    """
    ends = month_ends(prices)
    # The first month's end on or after a date; later trades count nowhere yet.
    month = F.coalesce(*(F.when(F.col("date") <= F.lit(end), number) for number, end in enumerate(ends, 1)), F.lit(None).cast("int"))
    changes = (trades.withColumn("month", month).where("month IS NOT NULL")
               .groupBy("account_id", "asset_id", "month").agg(F.sum("quantity").alias("change")))
    series = Window.partitionBy("account_id", "asset_id").orderBy("month")
    held = (changes.withColumn("position", F.sum("change").over(series))
            .withColumn("until", F.lead("month", 1, len(ends) + 1).over(series) - 1)
            .where("position != 0").withColumn("month", F.explode(F.sequence("month", "until")))
            .select("account_id", "asset_id", "position", F.get(F.array(*map(F.lit, ends)).cast("array<date>"), F.col("month") - 1).alias("date")))
    closes = stored_bars(prices).groupBy("asset_id", "date").agg(F.min("close_price").alias("close_price"))
    priced = held.join(as_of(held, closes, "asset_id", ["close_price"]), ["asset_id", "date"], "left")
    value = F.sum(F.col("position") * F.col("close_price")).cast("decimal(38,2)")
    return (priced.join(asset.select("asset_id", "currency"), "asset_id", "left").groupBy("account_id", "date", "currency")
            .agg(F.count(F.lit(1)).alias("n_held"), F.count_if(F.col("close_price").isNull()).alias("n_unpriced"),
                 F.coalesce(value, F.lit(0).cast("decimal(38,2)")).alias("market_value")))
