"""Compare settings of the RSI screens by the trades they would have made."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from screenlake.operators.bars import one_bar_per_day
from screenlake.operators.indicators import with_indicators

SETTING = ["rsi_window", "buy_below", "sell_above"]


def _rsi_of_windows(prices: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Each bar's RSI for every window, with the open price at which its signal would trade: the next bar's."""
    bars = one_bar_per_day(prices)
    for n in windows:
        bars = with_indicators(bars, rsi_window=n, sma_windows=()).withColumnRenamed("rsi", f"rsi_{n}")
    next_open = F.lead("open_price").over(Window.partitionBy("asset_id").orderBy("date")).cast("double")
    values = F.array(*(F.struct(F.lit(n).alias("rsi_window"), F.col(f"rsi_{n}").alias("rsi")) for n in windows))
    return bars.select("asset_id", "date", next_open.alias("trade_price"), values.alias("values")).select(
        "asset_id", "date", "trade_price", F.inline("values"))


def tune_rsi_settings(prices: DataFrame, windows: Sequence[int] = (5, 7, 14, 21), buy_below: Sequence[int] = (20, 25, 30, 35),
                      sell_above: Sequence[int] = (65, 70, 75, 80)) -> DataFrame:
    """For each combination of settings: the round trips it would have made in all assets, those won, and their mean return.

    Without a holding, an RSI below ``buy_below`` buys at the next bar's open; with one, an RSI above ``sell_above``
    sells there.  So of signals in a row that say the same only the first trades, and a purchase is sold at the next
    signal that trades.  Only bars with a signal are repeated for the settings they concern.
    """
    buys, sells = F.array(*map(F.lit, buy_below)), F.array(*map(F.lit, sell_above))
    signals = (_rsi_of_windows(prices, windows).where("trade_price IS NOT NULL")
               .withColumn("side", F.when((F.col("rsi") < max(buy_below)) & (F.col("trade_price") > 0), "buy").when(F.col("rsi") > min(sell_above), "sell"))
               .where("side IS NOT NULL")
               .withColumn("buy_below", F.explode(F.when(F.col("side") == "buy", F.filter(buys, lambda x: F.col("rsi") < x)).otherwise(buys)))
               .withColumn("sell_above", F.explode(F.when(F.col("side") == "sell", F.filter(sells, lambda x: F.col("rsi") > x)).otherwise(sells))))
    in_order = Window.partitionBy("asset_id", *SETTING).orderBy("date")
    trades = signals.withColumn("before", F.lag("side", 1, "sell").over(in_order)).where("side != before")
    trips = trades.withColumn("sold_at", F.lead("trade_price").over(in_order)).where("side = 'buy' AND sold_at IS NOT NULL")
    outcomes = trips.groupBy(*SETTING).agg(
        F.count(F.lit(1)).alias("n_trips"), F.count_if(F.col("sold_at") > F.col("trade_price")).alias("n_won"),
        F.avg(F.col("sold_at") / F.col("trade_price") - 1).alias("mean_return"))
    settings = prices.sparkSession.createDataFrame([(n, b, s) for n in windows for b in buy_below for s in sell_above], "rsi_window int, buy_below int, sell_above int")
    return settings.join(outcomes, SETTING, "left").fillna(0, ["n_trips", "n_won"])
