"""RSI and simple moving averages over daily closes, as window functions.

Semantics, per series ordered by date, windows counting rows:

* delta is close minus the previous close (NULL on the first row for
  ``price_delta``; 0 when it feeds the gain/loss sums).
* G and L are the sums of gains and of losses over the last ``rsi_window`` rows;
  RSI = 100 * G / (G + L), NULL before row ``rsi_window`` or when G + L = 0.
  This equals 100 - 100 / (1 + G/L) without ever forming an infinity.
* sma_n is the mean of the last n closes, NULL until n rows exist.

Closes are two-decimal, so all sums run on exact integer cents and each value
is a single division in double: ties at 30, 40, 70 or between the two averages
stay exact.  All windows share one partitioning (the series key) and one sort,
so the whole indicator set costs a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from screenlake.functions import cents, storage_decimal
from screenlake.operators.bars import calendar_slice, latest_dates_slice, one_bar_per_day

RSI_WINDOW = 7
SHORT_SMA = 5
LONG_SMA = 10


def _ordered(key: str):
    return Window.partitionBy(key).orderBy("date")


def _trailing(key: str, n: int):
    return _ordered(key).rowsBetween(1 - n, Window.currentRow)


def _with_cents_and_delta(bars: DataFrame, key: str, scale: int) -> DataFrame:
    w = _ordered(key)
    return (bars.withColumn("_c", cents("close_price", scale))
            .withColumn("_rn", F.row_number().over(w))
            .withColumn("_d", F.col("_c") - F.lag("_c").over(w)))


def _with_gain_loss_sums(df: DataFrame, key: str, n: int) -> DataFrame:
    w = _trailing(key, n)
    gain = F.when(F.col("_d") > 0, F.col("_d")).otherwise(F.lit(0))
    loss = F.when(F.col("_d") < 0, -F.col("_d")).otherwise(F.lit(0))
    return df.withColumns({"_g": F.sum(gain).over(w), "_l": F.sum(loss).over(w)})


def sma_column_name(n: int) -> str:
    return f"sma_{n}"


def with_indicators(bars: DataFrame, key: str = "asset_id", rsi_window: int = RSI_WINDOW,
                    sma_windows: tuple[int, ...] = (SHORT_SMA, LONG_SMA), scale: int = 2) -> DataFrame:
    """Add ``sma_<n>`` for each window and ``rsi`` to one-bar-per-day rows.

    ``bars`` must hold at most one row per (key, date).  Helper columns are dropped.
    """
    unit = float(10 ** scale)
    df = _with_gain_loss_sums(_with_cents_and_delta(bars, key, scale), key, rsi_window)
    df = df.withColumns({
        sma_column_name(n): F.when(F.col("_rn") >= n,
                                   F.sum("_c").over(_trailing(key, n)).cast("double") / F.lit(unit * n))
        for n in sma_windows})
    denom = F.col("_g") + F.col("_l")
    rsi = F.when((F.col("_rn") >= rsi_window) & (denom > 0),
                 F.lit(100.0) * F.col("_g").cast("double") / denom.cast("double"))
    return df.withColumn("rsi", rsi).drop("_c", "_rn", "_d", "_g", "_l")


def price_delta(prices: DataFrame, key: str = "asset_id") -> DataFrame:
    """Close minus the previous close per bar, exact, NULL on each series' first row."""
    w = _ordered(key)
    bars = one_bar_per_day(prices, key)
    return bars.select(key, "date", "close_price",
                       (F.col("close_price") - F.lag("close_price").over(w)).alias("delta"))


def avg_gain_loss(prices: DataFrame, key: str = "asset_id", window: int = RSI_WINDOW,
                  scale: int = 2) -> DataFrame:
    """Mean gain and mean loss of the close over the row and the ``window - 1`` before it."""
    df = _with_gain_loss_sums(_with_cents_and_delta(one_bar_per_day(prices, key), key, scale), key, window)
    full = F.col("_rn") >= window
    unit = float(10 ** scale) * window
    return df.select(key, "date",
                     F.when(full, F.col("_g").cast("double") / F.lit(unit)).alias("avg_gain"),
                     F.when(full, F.col("_l").cast("double") / F.lit(unit)).alias("avg_loss"))


def indicator_series(prices: DataFrame, key: str = "asset_id", rsi_window: int = RSI_WINDOW,
                     short: int = SHORT_SMA, long: int = LONG_SMA, scale: int = 2) -> DataFrame:
    """Every stored bar with its close, SMA(short), SMA(long) and RSI, unrounded."""
    bars = one_bar_per_day(prices, key)
    out = with_indicators(bars, key, rsi_window, (short, long), scale)
    return out.select(key, "date", "close_price", sma_column_name(short), sma_column_name(long), "rsi")


def series_since(prices: DataFrame, changed: DataFrame, key: str = "asset_id") -> DataFrame:
    """``indicator_series`` from each asset's earliest changed bar on; other assets and earlier dates are left out.

    ``changed`` holds the bars that were added to ``prices``.  A bar can only change values from its own date on, and
    these rest on the ten days before it, so no other rows reach the windows.
    """
    first = changed.groupBy(key).agg(F.min("date").alias("_first"))
    touched = prices.join(first, key)
    before = latest_dates_slice(touched.where(F.col("date") < F.col("_first")), default_lookback_rows(), key)
    known = before.unionByName(touched.where(F.col("date") >= F.col("_first"))).drop("_first")
    return indicator_series(known, key).join(first, key).where(F.col("date") >= F.col("_first")).drop("_first")


def rsi(prices: DataFrame, key: str = "asset_id", window: int = RSI_WINDOW) -> DataFrame:
    """RSI over simple means for every stored bar."""
    return indicator_series(prices, key, rsi_window=window).select(key, "date", "rsi")


def sma(prices: DataFrame, key: str = "asset_id", short: int = SHORT_SMA, long: int = LONG_SMA) -> DataFrame:
    """Short and long simple moving averages for every stored bar."""
    return indicator_series(prices, key, short=short, long=long).select(
        key, "date", sma_column_name(short), sma_column_name(long))


def default_lookback_rows(rsi_window: int = RSI_WINDOW, short: int = SHORT_SMA, long: int = LONG_SMA) -> int:
    """Rows that reproduce the last row of the full series: RSI needs one extra for its first delta."""
    return max(rsi_window + 1, short, long)


def _last_row(series: DataFrame, key: str) -> DataFrame:
    latest = F.max("date").over(Window.partitionBy(key))
    return series.withColumn("_latest", latest).where(F.col("date") == F.col("_latest")).drop("_latest")


def latest_indicators(prices: DataFrame, key: str = "asset_id", rsi_window: int = RSI_WINDOW,
                      short: int = SHORT_SMA, long: int = LONG_SMA, lookback: str = "rows",
                      lookback_days: int | None = None, scale: int = 2) -> DataFrame:
    """Each series' snapshot: its last row with SMA(short), SMA(long) and RSI, unrounded.

    ``lookback="rows"`` (the default) computes on each series' last
    ``max(rsi_window + 1, short, long)`` dates, which gives the same values as the
    full history while shuffling only those rows.  ``lookback="calendar"`` keeps
    bars dated within ``lookback_days`` (default ``max(windows) - 1``) of the
    series' own latest date and runs the windows over those rows alone.
    ``lookback="none"`` computes over the whole history.
    """
    if lookback == "rows":
        sliced = latest_dates_slice(prices, default_lookback_rows(rsi_window, short, long), key)
    elif lookback == "calendar":
        days = lookback_days if lookback_days is not None else max(rsi_window, short, long) - 1
        sliced = calendar_slice(prices, days, key)
    elif lookback == "none":
        sliced = prices
    else:
        raise ValueError(f"unknown lookback mode {lookback!r}")
    series = with_indicators(one_bar_per_day(sliced, key), key, rsi_window, (short, long), scale)
    return _last_row(series, key).select(key, "date", sma_column_name(short), sma_column_name(long), "rsi")


def round_indicators(df: DataFrame, short: int = SHORT_SMA, long: int = LONG_SMA) -> DataFrame:
    """Storage rounding, half away from zero: SMAs to decimal(10,2), RSI to decimal(5,2); NULLs stay."""
    s, l = sma_column_name(short), sma_column_name(long)
    return df.withColumns({s: storage_decimal(s, 10), l: storage_decimal(l, 10), "rsi": storage_decimal("rsi", 5)})
