"""Daily bars: normalising vendor rows, checking them against the storage types,
period and lookback slices, and one-bar-per-day ordering of stored prices.

Stored price series are partitioned by asset.  Rows per asset are bounded by the
trading calendar, which does not grow with the data, so a window per asset never
holds more than a few thousand rows however many listings there are.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, Window, functions as F

from screenlake.functions import (
    date_from_vendor_ts, nan_to_null, storage_decimal, to_bigint_if_whole,
)
from screenlake.schemas import BAR_VALUES

PRICE_FIELDS = ["close_price", "open_price", "high_price", "low_price"]

# Period tokens the vendor accepts.
PERIOD_TOKENS = ("1d", "5d", "3mo", "6mo", "1y", "2y", "5y", "10y", "ytd", "max")

# Reasons a landed bar is not loaded, in the order they are checked.
BAR_REJECT_REASONS = ("incomplete", "price_out_of_range", "volume_invalid", "unknown_ticker")


def normalize_bars(raw: DataFrame) -> DataFrame:
    """Vendor rows to (date, close, open, high, low, volume, ticker), close first.

    The date is the first ten characters of the vendor timestamp, with no time-zone
    shift.  NaN becomes NULL; values are otherwise unchanged and repeats are kept.
    """
    return raw.select(
        date_from_vendor_ts("ts").alias("date"),
        nan_to_null("close").alias("close_price"),
        nan_to_null("open").alias("open_price"),
        nan_to_null("high").alias("high_price"),
        nan_to_null("low").alias("low_price"),
        nan_to_null("volume").alias("volume"),
        F.col("ticker"),
    )


def drop_incomplete_rows(bars: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop rows with a NULL (or NaN) in any kept column; other rows pass unchanged."""
    return bars.na.drop("any", subset=columns or bars.columns)


def period_filter(bars: DataFrame, period: str = "1d", as_of: dt.date | str | None = None,
                  key: str = "ticker") -> DataFrame:
    """Keep each series' bars inside a vendor period token, counted back from ``as_of``.

    ``Nd`` keeps every row on the series' N latest distinct dates; ``Nmo`` and
    ``Ny`` keep dates after as_of minus that many calendar months (month ends
    clamp); ``ytd`` starts on 1 January; ``max`` keeps everything.  Rows dated
    after ``as_of`` or with no date are dropped first.
    """
    if period not in PERIOD_TOKENS:
        raise ValueError(f"unknown period {period!r}; expected one of {', '.join(PERIOD_TOKENS)}")
    as_of_col = F.lit(as_of).cast("date") if as_of is not None else F.current_date()
    kept = bars.where(F.col("date").isNotNull() & (F.col("date") <= as_of_col))
    if period == "max":
        return kept
    if period == "ytd":
        return kept.where(F.col("date") >= F.trunc(as_of_col, "year"))
    n, unit = re.fullmatch(r"(\d+)(d|mo|y)", period).groups()
    n = int(n)
    if unit == "d":
        w = Window.partitionBy(key).orderBy(F.col("date").desc())
        return kept.withColumn("_day_rank", F.dense_rank().over(w)).where(F.col("_day_rank") <= n).drop("_day_rank")
    months = n if unit == "mo" else 12 * n
    return kept.where(F.col("date") > F.add_months(as_of_col, -months))


def _reject_reason(date: Column, prices: dict[str, Column], volume_raw: Column,
                   rounded: dict[str, Column], volume: Column) -> Column:
    incomplete = date.isNull() | volume_raw.isNull() | F.isnan(volume_raw)
    for raw in prices.values():
        incomplete = incomplete | raw.isNull() | F.isnan(raw)
    out_of_range = F.lit(False)
    for c in rounded.values():
        out_of_range = out_of_range | c.isNull()
    return (F.when(incomplete, F.lit("incomplete"))
            .when(out_of_range, F.lit("price_out_of_range"))
            .when(volume.isNull(), F.lit("volume_invalid")))


def check_vendor_bars(raw: DataFrame, scale: int = 2) -> DataFrame:
    """Check every landed vendor row against the storage contract.

    Returns one row per input row: ticker, ts, landed_at (when present), date,
    the prices rounded half away from zero to ``decimal(10, scale)`` from their
    shortest decimal text, the volume as bigint, and ``reason``: NULL for an
    accepted row, else 'incomplete', 'price_out_of_range' or 'volume_invalid'.
    Rejected rows carry NULL values.  The asset table is not consulted.
    """
    raw_prices = {"close_price": F.col("close"), "open_price": F.col("open"),
                  "high_price": F.col("high"), "low_price": F.col("low")}
    date = date_from_vendor_ts("ts")
    rounded = {name: storage_decimal(c, 10, scale) for name, c in raw_prices.items()}
    volume = to_bigint_if_whole(F.col("volume"))
    reason = _reject_reason(date, raw_prices, F.col("volume"), rounded, volume)
    extra = [F.col("landed_at")] if "landed_at" in raw.columns else []
    checked = raw.select(
        F.col("ticker"), F.col("ts"), *extra, date.alias("date"),
        *[c.alias(n) for n, c in rounded.items()], volume.alias("volume"), reason.alias("reason"))
    return checked.select(
        "ticker", "ts", *(["landed_at"] if extra else []),
        F.col("date"),
        *[F.when(F.col("reason").isNull(), F.col(n)).alias(n) for n in PRICE_FIELDS + ["volume"]],
        "reason")


def conform_types(raw: DataFrame, scale: int = 2) -> DataFrame:
    """Stored values or a reject reason for each vendor row (ticker, date, prices, volume, reason)."""
    return check_vendor_bars(raw, scale).select("ticker", "date", *PRICE_FIELDS, "volume", "reason")


def asset_ids_by(asset: DataFrame, column: str) -> DataFrame:
    """One row per value of ``column`` with the ascending list of asset ids claiming it.

    Joining this instead of the asset table keeps a lookup from multiplying the
    probe side: callers explode the list only for rows they accept.
    """
    return (asset.where(F.col("asset_id").isNotNull() & F.col(column).isNotNull())
            .groupBy(column)
            .agg(F.sort_array(F.collect_list("asset_id")).alias("asset_ids")))


def check_and_resolve_bars(raw: DataFrame, asset: DataFrame, scale: int = 2) -> DataFrame:
    """Checked vendor rows with the asset ids of their exact ticker attached.

    An accepted row whose ticker no asset holds gets reason 'unknown_ticker'.
    Still one row per input row; ``asset_ids`` lists every matching listing.
    """
    checked = check_vendor_bars(raw, scale)
    joined = checked.join(asset_ids_by(asset, "ticker"), "ticker", "left")
    reason = F.coalesce(F.col("reason"), F.when(F.col("asset_ids").isNull(), F.lit("unknown_ticker")))
    return joined.withColumn("reason", reason)


def bar_rejects(resolved: DataFrame) -> DataFrame:
    """Rejected landed rows with their reason (ticker, ts, landed_at, reason)."""
    return resolved.where(F.col("reason").isNotNull()).select("ticker", "ts", "landed_at", "reason")


def accepted_bars(resolved: DataFrame) -> DataFrame:
    """Accepted landed rows, one per matching asset, with their landing time."""
    return (resolved.where(F.col("reason").isNull())
            .select("ticker", "landed_at", "date", *PRICE_FIELDS, "volume",
                    F.explode("asset_ids").alias("asset_id")))


def resolve_asset_by_ticker(bars: DataFrame, asset: DataFrame) -> DataFrame:
    """Left join bars to the asset table on the exact ticker.

    A ticker on several asset rows yields one row per asset; an unknown ticker
    keeps its row with a NULL asset_id.
    """
    return bars.join(asset.select("ticker", "asset_id").where(F.col("ticker").isNotNull()), "ticker", "left")


def first_landed_bars(bars: DataFrame) -> DataFrame:
    """One bar per (asset_id, date): the earliest landed, ties to the smallest values.

    An aggregate on the struct (landed_at, close, open, high, low, volume), so
    repeated fetches collapse map-side before the shuffle.
    """
    order = F.struct("landed_at", *BAR_VALUES)
    return (bars.groupBy("asset_id", "date").agg(F.min(order).alias("_w"))
            .select("date", *[F.col(f"_w.{c}").alias(c) for c in BAR_VALUES], "asset_id",
                    F.col("_w.landed_at").alias("landed_at")))


def stored_bars(prices: DataFrame, key: str = "asset_id") -> DataFrame:
    """Stored rows that belong to an asset."""
    return prices.where(F.col(key).isNotNull())


def one_bar_per_day(prices: DataFrame, key: str = "asset_id") -> DataFrame:
    """One row per (key, date): the smallest (close, open, high, low, volume) when stored twice.

    Uses a window partitioned by ``key`` only, so the indicator windows that follow
    (same partitioning, ordered by date) reuse its shuffle and its sort.
    """
    w = Window.partitionBy(key).orderBy("date", *BAR_VALUES)
    prev = F.lag("date").over(w)
    return (stored_bars(prices, key).withColumn("_prev_date", prev)
            .where(F.col("_prev_date").isNull() | (F.col("_prev_date") != F.col("date")))
            .drop("_prev_date"))


def latest_dates_slice(prices: DataFrame, n: int, key: str = "asset_id") -> DataFrame:
    """Rows on each series' ``n`` latest distinct dates (row mode lookback).

    ``dense_rank() <= n`` is planned as a window group limit, which also runs a
    partial limit before the shuffle, so only about n rows per asset move.
    """
    w = Window.partitionBy(key).orderBy(F.col("date").desc())
    return (stored_bars(prices, key).withColumn("_day_rank", F.dense_rank().over(w))
            .where(F.col("_day_rank") <= n).drop("_day_rank"))


def calendar_slice(prices: DataFrame, days: int, key: str = "asset_id") -> DataFrame:
    """Rows dated on or after each series' own latest date minus ``days`` (calendar mode).

    That span holds at most ``days + 1`` dates, so only rows on so many latest dates are shuffled.
    """
    latest = F.max("date").over(Window.partitionBy(key))
    return (latest_dates_slice(prices, days + 1, key).withColumn("_latest", latest)
            .where(F.col("date") >= F.date_sub(F.col("_latest"), days)).drop("_latest"))


def lookback_slice(prices: DataFrame, rows: int = 10, key: str = "asset_id") -> DataFrame:
    """Each asset's last ``rows`` stored closes, anchored on that asset's own latest date."""
    return one_bar_per_day(latest_dates_slice(prices, rows, key), key).select(key, "date", "close_price")


def ordered_bars(prices: DataFrame, key: str = "asset_id") -> DataFrame:
    """Number each asset's bars 1, 2, 3, ... in ascending date order, one bar per date."""
    w = Window.partitionBy(key).orderBy("date")
    return (one_bar_per_day(prices, key)
            .select(key, "date", "close_price", F.row_number().over(w).cast("int").alias("row_number")))


def latest_date_per_asset(prices: DataFrame, key: str = "asset_id") -> DataFrame:
    """Each asset's last stored date (partial aggregation, one row per asset)."""
    return stored_bars(prices, key).groupBy(key).agg(F.max("date").alias("latest_date"))
