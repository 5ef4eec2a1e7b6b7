"""How prices moved: the returns of watched listings over time, and what followed each signal."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from screenlake.functions import cents
from screenlake.operators.bars import one_bar_per_day
from screenlake.operators.signals import SIGNALS, signals_met

# Rows after a signal at which its outcome is measured.
OUTCOME_HORIZONS = (1, 5, 20)

# What every bar meets: the yardstick for the signals.
ANY_BAR = "all"


def daily_returns(prices: DataFrame) -> DataFrame:
    """Each asset's return since its previous stored close, where that close is positive."""
    close = cents("close_price")
    before = F.lag(close).over(Window.partitionBy("asset_id").orderBy("date"))
    return (one_bar_per_day(prices)
            .select("asset_id", "date", F.when(before > 0, close / before - 1).alias("daily_return"))
            .where(F.col("daily_return").isNotNull()))


def watchlist_performance(positions: DataFrame, asset: DataFrame, prices: DataFrame) -> DataFrame:
    """Per watchlist and date, the mean daily return of its listings and how many of them have one.

    ``positions`` holds one row per watchlist and distinct ticker.  A ticker on several
    asset rows brings in each of them.  Unwatched assets drop out before the windows.
    """
    listed = positions.join(asset.select("ticker", "asset_id"), "ticker").select("watchlist_id", "asset_id")
    returns = daily_returns(prices.join(listed.select("asset_id").distinct(), "asset_id", "left_semi"))
    return (returns.join(listed, "asset_id").groupBy("watchlist_id", "date")
            .agg(F.count(F.lit(1)).alias("n_listings"), F.round(F.avg("daily_return"), 12).alias("mean_return")))


def signal_backtest(series: DataFrame, horizons: tuple[int, ...] = OUTCOME_HORIZONS) -> DataFrame:
    """Per signal and horizon, how often the close was higher or lower that many rows later, and the mean return.

    ``series`` holds every bar with its indicators.  The signal 'all' counts every bar.
    A signal that was never followed so far keeps a row with n = 0.
    """
    w = Window.partitionBy("asset_id").orderBy("date")
    close = cents("close_price")
    outcomes = F.array(*[F.struct(F.lit(h).alias("horizon"), F.lead(close, h).over(w).alias("later")) for h in horizons])
    met = series.select(close.alias("close"), outcomes.alias("outcomes"),
                        F.concat(F.array(F.lit(ANY_BAR)), signals_met(series)).alias("signals"))
    seen = (met.where(F.col("close") > 0).select("close", "signals", F.inline("outcomes"))
            .where(F.col("later").isNotNull()).select("close", "later", "horizon", F.explode("signals").alias("signal")))
    measured = seen.groupBy("signal", "horizon").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("later") > F.col("close")).alias("n_up"),
        F.count_if(F.col("later") < F.col("close")).alias("n_down"),
        F.round(F.avg(F.col("later") / F.col("close") - 1), 12).alias("mean_return"))
    pairs = F.array(*[F.struct(F.lit(s).alias("signal"), F.lit(h).alias("horizon")) for s in (ANY_BAR, *SIGNALS) for h in horizons])
    every = series.sparkSession.range(1).select(F.inline(pairs))
    return every.join(measured, ["signal", "horizon"], "left").na.fill(0, ["n", "n_up", "n_down"])
