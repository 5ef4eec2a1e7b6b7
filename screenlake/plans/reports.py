"""Read-only queries over a warehouse folder of Parquet tables.

The folder holds the tables by name: ``vendor_bars`` (landed raw bars),
``asset``, ``watchlist``, ``price_history``, ``indicator_history``,
``broker_export`` and ``booked_trades``, each as ``<name>.parquet``.  Every
function takes ``(spark, data_dir)``, reads only the tables it needs and
returns a lazy DataFrame; none of these tables is written to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from screenlake.operators import assets as A, bars as B, indicators as I, loads as L, performance as P, signals as S, trades as T
from screenlake.operators import audits as _audits, gains as _gains, matching as _matching, portfolio as _portfolio, positions as _positions, tuning as _tuning
from screenlake.operators.momentum import momentum_ranking as _momentum_ranking, momentum_scores
from screenlake.schemas import BROKER_EXPORT_COLUMNS, VENDOR_BARS
from screenlake.sources.tables import read_table, stored_price_scan as _stored_price_scan


#: The date that reports are made for unless told otherwise; it never follows the data.
BUSINESS_DATE = "2025-06-30"


def _landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vendor_bars", VENDOR_BARS)


def _prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_history")


def _asset(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "asset")


def _watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watchlist")


def _exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "broker_export").select("account_id", *BROKER_EXPORT_COLUMNS)


# Bars ------------------------------------------------------------------------

def normalize_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.normalize_bars(_landed(spark, data_dir))


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.drop_incomplete_rows(B.normalize_bars(_landed(spark, data_dir)))


def period_filter(spark: SparkSession, data_dir: str, period: str = "1d",
                  as_of: dt.date | str = BUSINESS_DATE) -> DataFrame:
    landed = _landed(spark, data_dir)
    return B.period_filter(B.normalize_bars(landed), period, as_of)


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.conform_types(_landed(spark, data_dir))


def price_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.bar_rejects(B.check_and_resolve_bars(_landed(spark, data_dir), _asset(spark, data_dir)))


def resolve_asset_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    checked = B.conform_types(_landed(spark, data_dir)).where(F.col("reason").isNull()).drop("reason")
    return B.resolve_asset_by_ticker(checked, _asset(spark, data_dir)).select(
        "ticker", "date", *B.PRICE_FIELDS, "volume", "asset_id")


def _accepted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.accepted_bars(B.check_and_resolve_bars(_landed(spark, data_dir), _asset(spark, data_dir)))


def new_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    winners = B.first_landed_bars(_accepted_bars(spark, data_dir))
    return L.new_prices(winners, _prices(spark, data_dir))


def duplicate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.duplicate_bars(_accepted_bars(spark, data_dir))


def ignored_price_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.ignored_price_corrections(_accepted_bars(spark, data_dir), _prices(spark, data_dir))


def stored_price_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_price_scan(_prices(spark, data_dir))


def lookback_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.lookback_slice(_prices(spark, data_dir), I.default_lookback_rows())


def ordered_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.ordered_bars(_prices(spark, data_dir))


def latest_date_per_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.latest_date_per_asset(_prices(spark, data_dir))


def watchlist_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.watchlist_prices(_prices(spark, data_dir), _asset(spark, data_dir), _watchlist(spark, data_dir))


def missing_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    positions = S.watchlist_positions(_watchlist(spark, data_dir))
    return A.missing_tickers(positions, _asset(spark, data_dir), _prices(spark, data_dir), _landed(spark, data_dir))


def asset_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.asset_conflicts(_asset(spark, data_dir))


# Indicators ------------------------------------------------------------------

def price_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.price_delta(_prices(spark, data_dir))


def avg_gain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.avg_gain_loss(_prices(spark, data_dir))


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.rsi(_prices(spark, data_dir))


def sma(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.sma(_prices(spark, data_dir))


def indicator_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.indicator_series(_prices(spark, data_dir))


def latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.latest_indicators(_prices(spark, data_dir))


def calendar_lookback_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.latest_indicators(_prices(spark, data_dir), lookback="calendar")


def new_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = I.round_indicators(I.latest_indicators(_prices(spark, data_dir)))
    return L.new_indicators(snap, read_table(spark, data_dir, "indicator_history"))


def indicator_history_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.indicator_history_mismatches(_prices(spark, data_dir), read_table(spark, data_dir, "indicator_history"))


def momentum_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return momentum_scores(_prices(spark, data_dir))


def momentum_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return _momentum_ranking(_prices(spark, data_dir))


def watchlist_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    positions = S.watchlist_positions(_watchlist(spark, data_dir))
    return P.watchlist_performance(positions, _asset(spark, data_dir), _prices(spark, data_dir))


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.signal_backtest(I.indicator_series(_prices(spark, data_dir)))


# Signals ---------------------------------------------------------------------

def labelled_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.label_snapshot(I.latest_indicators(_prices(spark, data_dir)))


def _ticker_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.with_ticker(I.latest_indicators(_prices(spark, data_dir)), _asset(spark, data_dir))


def screen_overbought(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.screen_overbought(_ticker_snapshot(spark, data_dir)).select("asset_id", "ticker", "date", "rsi")


def screen_oversold(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.screen_oversold(_ticker_snapshot(spark, data_dir)).select("asset_id", "ticker", "date", "rsi")


def screen_undervalued(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.screen_undervalued(_ticker_snapshot(spark, data_dir)).select("asset_id", "ticker", "date", "rsi")


def screen_bullish(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.screen_bullish(_ticker_snapshot(spark, data_dir)).select("asset_id", "ticker", "date", "sma_5", "sma_10")


def screen_bearish(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.screen_bearish(_ticker_snapshot(spark, data_dir)).select("asset_id", "ticker", "date", "sma_5", "sma_10")


def signal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.signal_history(I.indicator_series(_prices(spark, data_dir)))


def signal_counts_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.signal_counts_by_date(I.indicator_series(_prices(spark, data_dir)))


def rsi_distribution_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.rsi_distribution_by_date(I.indicator_series(_prices(spark, data_dir)))


def _watched(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    watchlist = _watchlist(spark, data_dir)
    snapshot = I.latest_indicators(_prices(spark, data_dir))
    watched = S.watched_snapshot(S.watchlist_positions(watchlist), _asset(spark, data_dir), snapshot)
    return watched, watchlist


def signal_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    watched, watchlist = _watched(spark, data_dir)
    return S.signal_lists(watched, watchlist)


def daily_digest(spark: SparkSession, data_dir: str, as_of: dt.date | str = BUSINESS_DATE) -> DataFrame:
    watched, watchlist = _watched(spark, data_dir)
    return S.daily_digest(watched, watchlist, as_of)


# Trades ----------------------------------------------------------------------

def normalize_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.normalize_trades(_exports(spark, data_dir))


def trade_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.trade_rejects(T.check_trades(_exports(spark, data_dir), _asset(spark, data_dir)))


def resolve_asset_by_isin(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.resolve_asset_by_isin(T.normalize_trades(_exports(spark, data_dir)), _asset(spark, data_dir))


def _accepted_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.accepted_trades(T.check_trades(_exports(spark, data_dir), _asset(spark, data_dir)))


def new_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.new_trades(_accepted_trades(spark, data_dir), read_table(spark, data_dir, "booked_trades"))


def new_trades_by_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.new_trades(_accepted_trades(spark, data_dir), read_table(spark, data_dir, "booked_trades"),
                        match_asset=True)


def trade_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _positions.trade_positions(read_table(spark, data_dir, "booked_trades"))


def realised_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gains.realised_gains(read_table(spark, data_dir, "booked_trades"))


def trade_signal_review(spark: SparkSession, data_dir: str) -> DataFrame:
    trades = read_table(spark, data_dir, "booked_trades")
    return _portfolio.trade_signal_review(trades, I.indicator_series(_prices(spark, data_dir)))


def portfolio_month_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return _portfolio.month_values(read_table(spark, data_dir, "booked_trades"), _prices(spark, data_dir), _asset(spark, data_dir))


def asset_match_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _matching.asset_match_suggestions(_exports(spark, data_dir), _asset(spark, data_dir))


def tune_rsi_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tuning.tune_rsi_settings(_prices(spark, data_dir))


# Audits ----------------------------------------------------------------------

def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gaps that are left in the stored prices once all landed bars are loaded."""
    loaded = _prices(spark, data_dir).select("asset_id", "date").unionByName(new_prices(spark, data_dir).select("asset_id", "date"))
    return _audits.price_gaps(loaded, _asset(spark, data_dir))


def reconcile_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    checked = T.check_trades(_exports(spark, data_dir), _asset(spark, data_dir))
    return _audits.reconcile_trades(checked, read_table(spark, data_dir, "booked_trades"))
