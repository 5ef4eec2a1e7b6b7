"""Momentum scoring: the successor of the simple RSI and moving-average screens.

For each asset's latest bar the score blends its returns over roughly one,
three and six months of trading rows (21, 63 and 126 rows back), weighted
towards the longer horizons, which is the usual time-series momentum recipe.
Returns use exact cents, so a flat series scores exactly 0.  The score is NULL
until the asset has the longest horizon of history.  Only each asset's last
``max(horizons) + 1`` dates are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from screenlake.functions import cents
from screenlake.operators.bars import latest_dates_slice, one_bar_per_day

# Horizons in trading rows and their weights in the blended score.
HORIZONS = (21, 63, 126)
WEIGHTS = (0.2, 0.3, 0.5)


def momentum_scores(prices: DataFrame, key: str = "asset_id", horizons: tuple[int, ...] = HORIZONS,
                    weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """One row per asset: its latest date, the return over each horizon and the blended score."""
    if len(horizons) != len(weights):
        raise ValueError("one weight per horizon")
    bars = one_bar_per_day(latest_dates_slice(prices, max(horizons) + 1, key), key)
    w = Window.partitionBy(key).orderBy("date")
    c = cents("close_price")
    rets = {f"return_{h}": F.when(F.lag(c, h).over(w) > 0, c.cast("double") / F.lag(c, h).over(w) - 1.0)
            for h in horizons}
    scored = bars.select(key, "date", *[v.alias(k) for k, v in rets.items()])
    score = sum((F.col(f"return_{h}") * F.lit(wt) for h, wt in zip(horizons, weights)), F.lit(0.0))
    latest = F.max("date").over(Window.partitionBy(key))
    return (scored.withColumn("_latest", latest).where(F.col("date") == F.col("_latest")).drop("_latest")
            .withColumn("momentum_score", score))


def momentum_ranking(prices: DataFrame, horizons: tuple[int, ...] = HORIZONS, list_share: int = 10) -> DataFrame:
    """Rank all assets on each date by their mean return over the horizons, with buy and sell lists.

    Younger listings are scored on the horizons they have.  The best and the worst
    1 / ``list_share`` of a date are its 'buy' and 'sell' lists; an asset that ties into
    both is on neither.  Ranks are counted within narrow bands of scores plus the counts
    of the bands above, so no task gathers all assets of a date.
    """
    series = Window.partitionBy("asset_id").orderBy("date")
    close = cents("close_price")
    returns = F.array_compact(F.array(*[
        F.when(F.lag(close, h).over(series) > 0, close / F.lag(close, h).over(series) - 1) for h in horizons]))
    total = F.aggregate("returns", F.lit(0.0), lambda a, r: a + r)
    scored = (one_bar_per_day(prices).select("date", "asset_id", returns.alias("returns")).where(F.size("returns") > 0)
              .select("date", "asset_id", F.round(total / F.size("returns"), 9).alias("score"))
              .withColumn("band", F.floor(F.col("score") * 1000)))
    by_band = Window.partitionBy("date").orderBy("band")
    bands = (scored.groupBy("date", "band").agg(F.count(F.lit(1)).alias("held"))
             .withColumn("up_to", F.sum("held").over(by_band))
             .withColumn("n_ranked", F.sum("held").over(Window.partitionBy("date"))))
    within = Window.partitionBy("date", "band")
    ranked = (scored.withColumn("from_top", F.rank().over(within.orderBy(F.desc("score"))))
              .withColumn("from_bottom", F.rank().over(within.orderBy("score")))
              .join(bands, ["date", "band"])
              .withColumn("rank", F.col("n_ranked") - F.col("up_to") + F.col("from_top"))
              .withColumn("low_rank", F.col("up_to") - F.col("held") + F.col("from_bottom")))
    best, worst = (F.col(c) * list_share <= F.col("n_ranked") for c in ("rank", "low_rank"))
    side = F.when(best & ~worst, F.lit("buy")).when(worst & ~best, F.lit("sell"))
    return ranked.select("date", "asset_id", "score", "rank", "n_ranked", side.alias("side"))
