"""Lookups between watchlists, the asset dimension and stored prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from screenlake.operators.bars import stored_bars


def watched_tickers(watchlist: DataFrame) -> DataFrame:
    """Distinct non-null tickers named in any watchlist."""
    return (watchlist.select(F.explode("tickers").alias("ticker"))
            .where(F.col("ticker").isNotNull()).distinct())


def watched_rows(rows: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Rows whose exact ticker any watchlist names (a semi-join; rows never repeat)."""
    return rows.join(watched_tickers(watchlist), "ticker", "left_semi")


def watchlist_prices(prices: DataFrame, asset: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Stored prices of assets whose exact ticker any watchlist names, with that ticker.

    The watched assets are a semi-join of the small asset table, so the price
    table is probed once per row and a ticker in several watchlists adds nothing.
    """
    watched = asset.select("asset_id", "ticker").join(watched_tickers(watchlist), "ticker", "left_semi")
    return stored_bars(prices).join(watched, "asset_id").select("asset_id", "ticker", "date", "close_price")


def missing_tickers(positions: DataFrame, asset: DataFrame, prices: DataFrame, landed: DataFrame) -> DataFrame:
    """Watched tickers with no price data: no stored bar of an asset with that ticker and no landed row."""
    stored_ids = stored_bars(prices).select("asset_id").distinct()
    stored = asset.join(stored_ids, "asset_id", "left_semi").select("ticker")
    seen = stored.unionByName(landed.select("ticker")).where(F.col("ticker").isNotNull()).distinct()
    return positions.join(seen, "ticker", "left_anti").select("watchlist_id", "ticker", "position")


def asset_conflicts(asset: DataFrame) -> DataFrame:
    """Tickers and non-null ISINs claimed by two or more asset rows, with their ascending ids."""
    def shared(column: str, kind: str) -> DataFrame:
        return (asset.where(F.col(column).isNotNull()).groupBy(column)
                .agg(F.count(F.lit(1)).alias("_n"), F.sort_array(F.collect_list("asset_id")).alias("asset_ids"))
                .where(F.col("_n") > 1)
                .select(F.lit(kind).alias("kind"), F.col(column).alias("value"), "asset_ids"))
    return shared("ticker", "ticker").unionByName(shared("isin", "isin"))
