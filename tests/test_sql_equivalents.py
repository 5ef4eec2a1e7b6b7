"""Each report against its plain-SQL statement, run on DuckDB over the same tables."""

import os

import duckdb
import pytest

from screenlake.plans import reports, sql_equivalents as sql
from tests.helpers import multiset

TABLES = ["vendor_bars", "asset", "watchlist", "price_history", "indicator_history", "broker_export", "booked_trades"]

PAIRS = {
    "indicator_series": sql.INDICATOR_SERIES, "rsi": sql.RSI_PER_BAR, "sma": sql.SMA_PER_BAR,
    "price_delta": sql.PRICE_DELTA_PER_BAR, "avg_gain_loss": sql.AVG_GAIN_LOSS_PER_BAR,
    "latest_indicators": sql.LATEST_INDICATORS, "calendar_lookback_snapshot": sql.CALENDAR_LOOKBACK_SNAPSHOT,
    "labelled_snapshot": sql.LABELLED_SNAPSHOT, "screen_overbought": sql.SCREEN_OVERBOUGHT,
    "screen_oversold": sql.SCREEN_OVERSOLD, "screen_undervalued": sql.SCREEN_UNDERVALUED,
    "screen_bullish": sql.SCREEN_BULLISH, "screen_bearish": sql.SCREEN_BEARISH,
    "signal_history": sql.SIGNAL_HISTORY, "signal_counts_by_date": sql.SIGNAL_COUNTS_BY_DATE,
    "lookback_slice": sql.LOOKBACK_SLICE, "ordered_bars": sql.ORDERED_BARS,
    "latest_date_per_asset": sql.LATEST_DATE_PER_ASSET, "stored_price_scan": sql.STORED_PRICE_SCAN,
    "new_indicators": sql.NEW_INDICATORS, "indicator_history_mismatches": sql.INDICATOR_HISTORY_MISMATCHES,
    "normalize_bars": sql.NORMALIZE_BARS, "drop_incomplete_rows": sql.DROP_INCOMPLETE_ROWS,
    "period_filter": sql.PERIOD_FILTER_ONE_DAY, "conform_types": sql.CONFORM_TYPES,
    "price_rejects": sql.PRICE_REJECTS, "resolve_asset_by_ticker": sql.RESOLVE_ASSET_BY_TICKER,
    "new_prices": sql.NEW_PRICES, "duplicate_bars": sql.DUPLICATE_BARS,
    "ignored_price_corrections": sql.IGNORED_PRICE_CORRECTIONS, "watchlist_prices": sql.WATCHLIST_PRICES,
    "missing_tickers": sql.MISSING_TICKERS, "asset_conflicts": sql.ASSET_CONFLICTS,
    "daily_digest": sql.DAILY_DIGEST, "normalize_trades": sql.NORMALIZE_TRADES,
    "resolve_asset_by_isin": sql.RESOLVE_ASSET_BY_ISIN, "trade_rejects": sql.TRADE_REJECTS,
    "momentum_ranking": sql.MOMENTUM_RANKING, "watchlist_performance": sql.WATCHLIST_PERFORMANCE,
    "signal_backtest": sql.SIGNAL_BACKTEST,
    "trade_signal_review": sql.TRADE_SIGNAL_REVIEW, "portfolio_month_values": sql.PORTFOLIO_MONTH_VALUES,
    "asset_match_suggestions": sql.ASSET_MATCH_SUGGESTIONS, "price_gaps": sql.PRICE_GAPS, "reconcile_trades": sql.RECONCILE_TRADES,
    "new_trades": sql.NEW_TRADES, "new_trades_by_asset": sql.NEW_TRADES_BY_ASSET,
}


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(folder, t)}.parquet'")
    return con


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_report_matches_sql(spark, request, folder_fixture, name):
    folder = request.getfixturevalue(folder_fixture)
    got = getattr(reports, name)(spark, folder).collect()
    want = duck(folder).execute(PAIRS[name]).fetchall()
    assert multiset(got) == multiset(want)
