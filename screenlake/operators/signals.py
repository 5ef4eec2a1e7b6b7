"""Screens, signal labels, market breadth and the per-watchlist digest.

Screens read unrounded indicator values.  NaN never reaches them (inputs turn
NaN into NULL) and a NULL value meets no screen.  Thresholds: overbought
rsi > 70, oversold rsi < 30, undervalued 30 <= rsi < 40, bullish sma_5 > sma_10,
bearish sma_5 < sma_10.  A level test, not a crossover: equal averages are in
neither trend list.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from screenlake.functions import long_date, one_decimal

OVERBOUGHT, OVERSOLD, UNDERVALUED, BULLISH, BEARISH = (
    "overbought", "oversold", "undervalued", "bullish", "bearish")
SIGNALS = (OVERBOUGHT, OVERSOLD, UNDERVALUED, BULLISH, BEARISH)
RSI_SIGNALS = (OVERBOUGHT, OVERSOLD, UNDERVALUED)

# Screen thresholds of the daily job.
OVERBOUGHT_ABOVE = 70.0
OVERSOLD_BELOW = 30.0
UNDERVALUED_BELOW = 40.0


def rsi_band(rsi: Column | str = "rsi") -> Column:
    rsi = F.col(rsi) if isinstance(rsi, str) else rsi
    return (F.when(rsi > OVERBOUGHT_ABOVE, F.lit(OVERBOUGHT))
            .when(rsi < OVERSOLD_BELOW, F.lit(OVERSOLD))
            .when(rsi < UNDERVALUED_BELOW, F.lit(UNDERVALUED)))


def trend(short: Column | str = "sma_5", long: Column | str = "sma_10") -> Column:
    short = F.col(short) if isinstance(short, str) else short
    long = F.col(long) if isinstance(long, str) else long
    return F.when(short > long, F.lit(BULLISH)).when(short < long, F.lit(BEARISH))


def label_snapshot(snapshot: DataFrame) -> DataFrame:
    """Add ``rsi_band`` (overbought, oversold, undervalued or NULL) and ``trend`` (bullish, bearish or NULL)."""
    return snapshot.withColumn("rsi_band", rsi_band()).withColumn("trend", trend())


def screen(snapshot: DataFrame, signal: str) -> DataFrame:
    """Rows meeting one named screen."""
    if signal in RSI_SIGNALS:
        return snapshot.where(rsi_band() == signal)
    if signal in (BULLISH, BEARISH):
        return snapshot.where(trend() == signal)
    raise ValueError(f"unknown signal {signal!r}")


def screen_overbought(snapshot: DataFrame) -> DataFrame:
    return screen(snapshot, OVERBOUGHT)


def screen_oversold(snapshot: DataFrame) -> DataFrame:
    return screen(snapshot, OVERSOLD)


def screen_undervalued(snapshot: DataFrame) -> DataFrame:
    return screen(snapshot, UNDERVALUED)


def screen_bullish(snapshot: DataFrame) -> DataFrame:
    return screen(snapshot, BULLISH)


def screen_bearish(snapshot: DataFrame) -> DataFrame:
    return screen(snapshot, BEARISH)


def with_ticker(snapshot: DataFrame, asset: DataFrame) -> DataFrame:
    """Attach the asset's ticker by asset_id (NULL when the asset is unknown)."""
    return snapshot.join(asset.select("asset_id", "ticker"), "asset_id", "left")


def signals_met(df: DataFrame) -> Column:
    """Array of the signals a row meets: at most one RSI signal and one trend signal."""
    return F.filter(F.array(rsi_band(), trend()), lambda s: s.isNotNull())


def signal_history(series: DataFrame, key: str = "asset_id") -> DataFrame:
    """One row per bar and signal it meets, carrying rsi, sma_5 and sma_10."""
    return series.select(key, "date", F.explode(signals_met(series)).alias("signal"),
                         "rsi", "sma_5", "sma_10")


def signal_counts_by_date(series: DataFrame) -> DataFrame:
    """Market breadth: per date, bars that date and bars meeting each signal.

    A plain grouped aggregate; partial counts are combined map-side, so a date
    held by every asset costs one row per map task in the shuffle.
    """
    band, tr = rsi_band(), trend()
    return series.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_assets"),
        *[F.count_if(band == s).alias(s) for s in RSI_SIGNALS],
        *[F.count_if(tr == s).alias(s) for s in (BULLISH, BEARISH)],
    ).select("date", "n_assets", *SIGNALS)


def rsi_distribution_by_date(series: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate RSI quartiles across assets per date, with the exact count of assets.

    ``percentile_approx`` merges fixed-size sketches map-side, so one date holding
    every asset does not gather its values into one task.  With the default
    accuracy the rank error is at most n / 10000.
    """
    q = F.percentile_approx("rsi", [0.25, 0.5, 0.75], accuracy)
    return (series.where(F.col("rsi").isNotNull()).groupBy("date")
            .agg(F.count(F.lit(1)).alias("n_assets"), q.alias("_q"))
            .select("date", "n_assets", F.col("_q")[0].alias("rsi_p25"),
                    F.col("_q")[1].alias("rsi_p50"), F.col("_q")[2].alias("rsi_p75")))


def watchlist_positions(watchlist: DataFrame) -> DataFrame:
    """One row per watchlist and distinct ticker with the 0-based position of its first occurrence.

    NULL entries are skipped and an empty list yields no rows; tickers compare exactly.
    """
    exploded = watchlist.select("watchlist_id", F.posexplode("tickers").alias("pos", "ticker"))
    return (exploded.where(F.col("ticker").isNotNull())
            .groupBy("watchlist_id", "ticker").agg(F.min("pos").cast("int").alias("position")))


def watched_snapshot(positions: DataFrame, asset: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Snapshot rows of each watchlist's tickers: every asset with exactly that ticker and a snapshot.

    Returns (watchlist_id, position, ticker, asset_id, rsi, sma_5, sma_10).
    """
    listed = positions.join(asset.select("ticker", "asset_id"), "ticker")
    return listed.join(snapshot.select("asset_id", "rsi", "sma_5", "sma_10"), "asset_id")


def watched_snapshot_by_ticker(positions: DataFrame, snapshot: DataFrame) -> DataFrame:
    """As ``watched_snapshot`` for a snapshot that already carries tickers (a snapshot file)."""
    cols = ["ticker", "asset_id", "rsi", "sma_5", "sma_10"]
    return positions.join(snapshot.select(*cols).where(F.col("ticker").isNotNull()), "ticker")


def _ordered_entries(signal: str, entry: Column) -> Column:
    """Collect the entries of rows meeting ``signal`` in watchlist order (position, then asset id)."""
    met = F.array_contains(F.col("_signals"), F.lit(signal))
    picked = F.collect_list(F.when(met, F.struct(F.col("position"), F.col("asset_id"), entry.alias("e"))))
    return F.transform(F.sort_array(picked), lambda s: s["e"])


def signal_lists(watched: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Five rows per watchlist, one per signal, each with its ordered (ticker, rsi) entries.

    rsi is NULL in the trend lists.  Every watchlist gets all five rows, lists
    possibly empty.  Grouping is per watchlist, bounded by the list's length.
    """
    rows = watched.withColumn("_signals", signals_met(watched))
    aggs = []
    for s in SIGNALS:
        rsi_value = F.col("rsi") if s in RSI_SIGNALS else F.lit(None).cast("double")
        aggs.append(_ordered_entries(s, F.struct(F.col("ticker"), rsi_value.alias("rsi"))).alias(s))
    lists = rows.groupBy("watchlist_id").agg(*aggs)
    empty = F.array().cast("array<struct<ticker:string,rsi:double>>")
    all_lists = watchlist.select("watchlist_id").join(lists, "watchlist_id", "left")
    stacked = F.explode(F.array(*[F.struct(F.lit(s).alias("signal"), F.coalesce(F.col(s), empty).alias("entries"))
                                  for s in SIGNALS]))
    return all_lists.select("watchlist_id", stacked.alias("_s")).select("watchlist_id", "_s.signal", "_s.entries")


def daily_digest(watched: DataFrame, watchlist: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The dated digest per watchlist: subject plus oversold, overbought, bullish and bearish sections.

    RSI sections hold one ``- TICKER: RSI x.x`` line per asset; trend sections
    join tickers with ', '; an empty section reads 'None'.  The undervalued list
    is screened (see ``signal_lists``) but not shown in the digest.
    """
    rows = watched.withColumn("_signals", signals_met(watched))
    line = F.concat(F.lit("- "), F.col("ticker"), F.lit(": RSI "), one_decimal("rsi"))
    sections = rows.groupBy("watchlist_id").agg(
        _ordered_entries(OVERSOLD, line).alias(OVERSOLD),
        _ordered_entries(OVERBOUGHT, line).alias(OVERBOUGHT),
        _ordered_entries(BULLISH, F.col("ticker")).alias(BULLISH),
        _ordered_entries(BEARISH, F.col("ticker")).alias(BEARISH),
    )
    subject = F.concat(F.lit("Assets to watch for "), long_date(F.lit(as_of).cast("date")))

    def section(name: str, sep: str) -> Column:
        items = F.col(name)
        return F.when(F.size(items) > 0, F.array_join(items, sep)).otherwise(F.lit("None")).alias(name)

    return (watchlist.select("watchlist_id").join(sections, "watchlist_id", "left")
            .select("watchlist_id", subject.alias("subject"),
                    section(OVERSOLD, "\n"), section(OVERBOUGHT, "\n"),
                    section(BULLISH, ", "), section(BEARISH, ", ")))
