"""Append-only loading: keep incoming rows whose key is not stored yet.

Every load is an anti-join of the incoming batch against the stored table on
the table's key.  The stored side can be bounded to the batch's date range
(``date_bounds``), a literal filter that reaches the Parquet scan, so a daily
batch does not shuffle the whole history.  The default plan is a sort-merge or
broadcast anti-join chosen by Spark from table sizes, revised by AQE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from screenlake.operators.bars import stored_bars
from screenlake.operators.indicators import indicator_series, round_indicators
from screenlake.schemas import BAR_VALUES, INDICATOR_COLUMNS, PRICE_COLUMNS, TRADE_COLUMNS

TRADE_MATCH_KEY = ("account_id", "date", "time", "quantity", "price", "value", "fee")


def within_dates(stored: DataFrame, bounds: tuple | None) -> DataFrame:
    """Limit the stored side of an anti-join to a [first, last] date range when given."""
    if bounds is None or bounds[0] is None:
        return stored
    first, last = (F.lit(bound).cast("date") for bound in bounds)
    if "month" in stored.columns:
        # A table partitioned by month: the others aren't read.
        stored = stored.where(F.col("month").between(F.trunc(first, "month"), F.trunc(last, "month")))
    return stored.where(F.col("date").between(first, last))


def new_prices(winners: DataFrame, stored: DataFrame, bounds: tuple | None = None) -> DataFrame:
    """Winning bars whose (asset_id, date) is not stored; first write wins, corrections are ignored."""
    return bars_not_stored(winners, stored, bounds).select(*PRICE_COLUMNS)


def bars_not_stored(bars: DataFrame, stored: DataFrame, bounds: tuple | None = None) -> DataFrame:
    """Bars, with all their columns, whose (asset_id, date) is not stored."""
    keys = within_dates(stored_bars(stored), bounds).select("asset_id", "date")
    return bars.join(keys, ["asset_id", "date"], "left_anti")


def new_indicators(rows: DataFrame, history: DataFrame, bounds: tuple | None = None) -> DataFrame:
    """Rounded indicator rows whose (asset_id, date) is not in the indicator history.

    The probe is the indicator history itself (a NULL asset id there matches nothing).
    """
    keys = within_dates(history.where(F.col("asset_id").isNotNull()), bounds).select("asset_id", "date")
    return rows.join(keys, ["asset_id", "date"], "left_anti").select(*INDICATOR_COLUMNS)


def new_trades(trades: DataFrame, booked: DataFrame, match_asset: bool = False,
               bounds: tuple | None = None) -> DataFrame:
    """Accepted trades with no booked row equal on account, date, time, quantity, price, value and fee.

    Plain equality: a NULL fee never matches.  With ``match_asset`` the asset
    must match too, so a booked trade in another asset no longer suppresses a row.
    Equal rows inside the batch are all kept (separate fills).
    """
    key = list(TRADE_MATCH_KEY) + (["asset_id"] if match_asset else [])
    stored = within_dates(booked, bounds).select(*key)
    return trades.join(stored, key, "left_anti").select(*TRADE_COLUMNS)


def trades_left_to_book(logged: DataFrame, booked: DataFrame) -> DataFrame:
    """Logged trades that an interrupted append has not booked yet, equal fills counted one by one.

    A load logs only trades without a booked match, so booked rows equal to logged ones are
    what the interrupted append got done.
    """
    touched = logged.select("account_id", "date").distinct()
    done = booked.join(touched, ["account_id", "date"], "left_semi").select(*TRADE_COLUMNS)
    return logged.select(*TRADE_COLUMNS).exceptAll(done)


def duplicate_bars(accepted: DataFrame) -> DataFrame:
    """(asset_id, date) keys that arrive with more than one distinct set of values.

    n_rows counts accepted rows (repeats included), n_versions the distinct value
    tuples, chosen_close the close of the bar that wins the load (earliest landed,
    ties to the smallest values).
    """
    values = F.struct(*BAR_VALUES)
    winner = F.min(F.struct("landed_at", *BAR_VALUES))
    return (accepted.groupBy("asset_id", "date")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(values).alias("n_versions"),
                 winner.alias("_w"))
            .where(F.col("n_versions") > 1)
            .select("asset_id", "date", "n_rows", "n_versions", F.col("_w.close_price").alias("chosen_close")))


def ignored_price_corrections(accepted: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct landed bars whose key is stored but whose values equal no stored row there."""
    tuples = (accepted.groupBy("asset_id", "date", *BAR_VALUES)
              .agg(F.min("landed_at").alias("first_landed_at")))
    stored = stored_bars(stored)
    keys = stored.select("asset_id", "date")
    return (tuples.join(keys, ["asset_id", "date"], "left_semi")
            .join(stored.select("asset_id", "date", *BAR_VALUES), ["asset_id", "date", *BAR_VALUES], "left_anti"))


def indicator_history_mismatches(prices: DataFrame, history: DataFrame) -> DataFrame:
    """Stored indicator rows that differ from a recomputation over the stored prices.

    NULL against a value differs; NULL against NULL does not.  Repeated stored
    rows are listed each time.  Only rows whose (asset_id, date) has a bar are
    compared.
    """
    recomputed = round_indicators(indicator_series(prices)).select("asset_id", "date", "sma_5", "sma_10", "rsi")
    stored = history.where(F.col("asset_id").isNotNull()).select(
        "asset_id", "date", F.col("sma_5").alias("stored_sma_5"),
        F.col("sma_10").alias("stored_sma_10"), F.col("rsi").alias("stored_rsi"))
    joined = stored.join(recomputed, ["asset_id", "date"])
    differs = (~F.col("stored_sma_5").eqNullSafe(F.col("sma_5"))
               | ~F.col("stored_sma_10").eqNullSafe(F.col("sma_10"))
               | ~F.col("stored_rsi").eqNullSafe(F.col("rsi")))
    return joined.where(differs).select("asset_id", "date", "stored_sma_5", "stored_sma_10", "stored_rsi",
                                        "sma_5", "sma_10", "rsi")
