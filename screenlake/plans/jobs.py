"""End-to-end jobs: price, indicator and trade loads, the daily screen, replays and extracts.

Each load follows one pattern: check the batch, write its rejects, compute the
rows whose key is not stored yet, materialise them with ``checkpoint()`` (in the
shared ``spark.checkpoint.dir``) and append them.  Materialising first matters:
the rows to append are defined by an anti-join against the table being appended
to, and a lazy plan re-run after the append would come back empty.  A price or
indicator load that dies half-way is repaired by running it again, since the
anti-join skips what is already stored.  Booked trades have no key, as equal
fills are legal, so trade loads log their rows before they append them, and the
next load first books what an interrupted one left.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from screenlake.operators.bars import (
    accepted_bars, asset_ids_by, bar_rejects, check_and_resolve_bars, first_landed_bars, normalize_bars, period_filter,
)
from screenlake.operators.indicators import indicator_series, latest_indicators, round_indicators, series_since
from screenlake.operators.loads import new_indicators, new_prices, new_trades, trades_left_to_book
from screenlake.operators.signals import (
    daily_digest, watched_snapshot, watched_snapshot_by_ticker, watchlist_positions,
)
from screenlake.operators.assets import watched_tickers
from screenlake.operators.restatement import corporate_actions, restated_closes
from screenlake.operators.trades import accepted_trades, check_trades, trade_rejects
from screenlake.schemas import INDICATOR_COLUMNS, INDICATOR_TABLE, PRICE_TABLE, TRADE_COLUMNS, TRADE_TABLE
from screenlake.sources.tables import Location, append_rows, copy_table, path_exists, read_stored
from screenlake.sources.snapshot_csv import read_snapshot_csv, write_snapshot_csv
from screenlake.sources.staged import read_staged_as_landed, write_staged_bars


def _run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def date_bounds(df: DataFrame) -> tuple | None:
    """(first, last) date of a batch: one aggregate row, used to prune the stored side of an anti-join."""
    row = df.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    return None if row is None or row["lo"] is None else (row["lo"], row["hi"])


class RejectedRows(ValueError):
    """Raised by a strict load when its batch holds rows that cannot be stored."""


def _write_rejects(rejects: DataFrame, location: Location | None, run_id: str, strict: bool = False) -> None:
    if strict:
        reasons = rejects.groupBy("reason").count().collect()
        if reasons:
            summary = ", ".join(f"{r['reason']}: {r['count']}" for r in reasons)
            raise RejectedRows(f"batch not loaded; rejected rows by reason: {summary}")
    if location is not None:
        append_rows(rejects.withColumn("run_id", F.lit(run_id)), location)


def loadable_bars(spark: SparkSession, landed: DataFrame, asset: DataFrame,
                     rejects_location: Location | None = None, period: str = "max",
                     as_of: dt.date | str | None = None, run_id: str | None = None,
                     strict: bool = False) -> DataFrame:
    """Check landed bars, write their rejects, and return the accepted ones, one row per matching asset.

    With ``strict`` any reject raises ``RejectedRows`` before anything is written.
    """
    resolved = check_and_resolve_bars(landed, asset).checkpoint()
    _write_rejects(bar_rejects(resolved), rejects_location, run_id or _run_id(), strict)
    accepted = accepted_bars(resolved)
    if period != "max":
        accepted = period_filter(accepted, period, as_of)
    return accepted


def load_prices(spark: SparkSession, landed: DataFrame, asset: DataFrame, price_table: Location,
                rejects_location: Location | None = None, period: str = "max",
                as_of: dt.date | str | None = None, strict: bool = False) -> DataFrame:
    """Load landed vendor bars into the price table, appending only (asset_id, date) keys not stored yet.

    Rejects (incomplete, price_out_of_range, volume_invalid, unknown_ticker) are
    written on every run.  Stored bars are never corrected: the first write wins.
    Returns the appended rows; a second run over the same input appends nothing.
    ``strict`` raises ``RejectedRows`` before any write when a row is rejected.
    """
    accepted = loadable_bars(spark, landed, asset, rejects_location, period, as_of, strict=strict)
    stored = read_stored(spark, price_table, PRICE_TABLE)
    new = new_prices(first_landed_bars(accepted), stored, date_bounds(accepted)).checkpoint()
    append_rows(new, price_table)
    return new


def load_staged_prices(spark: SparkSession, staged_dir: str, asset: DataFrame, price_table: Location,
                       rejects_location: Location | None = None, file_pattern: str = "staging_*.csv",
                       strict: bool = False) -> DataFrame:
    """Load staged bar files into the price table as ``load_prices`` loads landed bars.

    Staged files carry no landing time, so of several bars for one (asset_id, date)
    the one with the smallest values wins.
    """
    staged = read_staged_as_landed(spark, staged_dir, file_pattern)
    return load_prices(spark, staged, asset, price_table, rejects_location, strict=strict)


def append_indicator_rows(spark: SparkSession, rows: DataFrame, indicator_table: Location) -> DataFrame:
    """Append rounded indicator rows whose (asset_id, date) is not in the history; return them.

    Snapshot dates run from each stale asset's last bar to today, so a date bound
    would prune little; the probe is a plain anti-join on (asset_id, date).
    """
    history = read_stored(spark, indicator_table, INDICATOR_TABLE)
    new = new_indicators(rows.select(*INDICATOR_COLUMNS), history).checkpoint()
    append_rows(new, indicator_table)
    return new


def load_indicators(spark: SparkSession, price_table: Location, indicator_table: Location,
                    as_of: dt.date | str | None = None) -> DataFrame:
    """Append each asset's latest rounded RSI(7), SMA(5) and SMA(10) when new to the history.

    The snapshot is each asset's last stored row (dated on or before ``as_of``
    when given), even when its values are NULL or its date is old.
    """
    prices = read_stored(spark, price_table, PRICE_TABLE)
    if as_of is not None:
        prices = prices.where(F.col("date") <= F.lit(as_of).cast("date"))
    return append_indicator_rows(spark, round_indicators(latest_indicators(prices)), indicator_table)


def load_snapshot_file(spark: SparkSession, snapshot_path: str, asset: DataFrame, indicator_table: Location,
                       rejects_location: Location | None = None, strict: bool = False) -> DataFrame:
    """Append an indicator snapshot file to the indicator history, where asset and date are new to it.

    Rows get the ids of every asset with exactly their ticker.  Rows without a date
    or with an unknown ticker are rejected (ticker, date, reason); missing values are
    kept as NULL.  Of several rows for one (asset_id, date) the smallest is taken.
    """
    snapshot = read_snapshot_csv(spark, snapshot_path).drop("asset_id")
    reason = (F.when(F.col("date").isNull(), F.lit("missing_date"))
              .when(F.col("asset_ids").isNull(), F.lit("unknown_ticker")))
    resolved = (snapshot.join(asset_ids_by(asset, "ticker"), "ticker", "left")
                .withColumn("reason", reason).checkpoint())
    rejects = resolved.where(F.col("reason").isNotNull()).select("ticker", "date", "reason")
    _write_rejects(rejects, rejects_location, _run_id(), strict)
    accepted = resolved.where(F.col("reason").isNull()).withColumn("asset_id", F.explode("asset_ids"))
    rows = (round_indicators(accepted).groupBy("asset_id", "date")
            .agg(F.min(F.struct("sma_5", "sma_10", "rsi")).alias("_v")).select("asset_id", "date", "_v.*"))
    return append_indicator_rows(spark, rows, indicator_table)


def indicator_backfill(spark: SparkSession, price_table: Location, indicator_table: Location,
                       changed: DataFrame | None = None) -> DataFrame:
    """Append the rounded indicators of every stored bar missing from the history; return them.

    ``changed`` holds the bars stored since the last backfill, such as ``load_prices`` returns them.  Given these, only
    their assets are computed, each from its earliest new bar on, with the same result.
    """
    prices = read_stored(spark, price_table, PRICE_TABLE)
    series = indicator_series(prices) if changed is None else series_since(prices, changed)
    history = read_stored(spark, indicator_table, INDICATOR_TABLE)
    new = new_indicators(round_indicators(series), history).checkpoint()
    append_rows(new, indicator_table)
    return new


def restate_price_history(spark: SparkSession, landed: DataFrame, asset: DataFrame, price_table: Location,
                          restated_table: Location) -> DataFrame:
    """Write the stored closes, restated for all splits and dividends that landed, to a new table and return it.

    The price table stays as it is.  Later actions change every earlier price, so each run writes the whole history.
    """
    actions = corporate_actions(landed, asset)
    copy_table(restated_closes(read_stored(spark, price_table, PRICE_TABLE), actions), restated_table)
    return read_stored(spark, restated_table)


def load_trades(spark: SparkSession, exports: DataFrame, asset: DataFrame, booked_table: Location,
                rejects_location: Location | None = None, match_asset: bool = False,
                fee_fill: float | None = None, strict: bool = False, log_dir: str | None = None) -> DataFrame:
    """Clean broker exports, resolve assets by ISIN and append trades not booked yet.

    A trade is new unless a booked row is equal on account, date, time, quantity,
    price, value and fee (plus asset with ``match_asset``).  Equal rows inside
    one export are all appended, since they can be separate fills.  ``fee_fill``
    books trades that have no fee with that fee instead of rejecting them;
    ``strict`` raises ``RejectedRows`` before any write when a row is rejected.

    Rows are logged under ``log_dir`` (by default the table's path with ``.log``
    added) before they are appended.  Each load first books what an interrupted one
    left; the returned rows include these.  Loads into one table must not overlap.
    """
    log_dir = log_dir or _log_beside(booked_table)
    finished = _finish_trade_loads(spark, booked_table, log_dir)
    checked = check_trades(exports, asset, fee_fill).checkpoint()
    _write_rejects(trade_rejects(checked), rejects_location, _run_id(), strict)
    accepted = accepted_trades(checked)
    booked = read_stored(spark, booked_table, TRADE_TABLE)
    run_id = _run_id()
    run_log = f"{log_dir}/rows/run_id={run_id}"
    new_trades(accepted, booked, match_asset, date_bounds(accepted)).write.parquet(run_log)
    new = spark.read.schema(TRADE_TABLE).parquet(run_log).select(*TRADE_COLUMNS)
    append_rows(new, booked_table)
    _mark_booked(spark, log_dir, run_id)
    for rows in finished:
        new = new.unionByName(rows)
    return new


def _log_beside(table: Location) -> str:
    if not isinstance(table, str):
        raise ValueError("a load into a table that is not a folder needs a log_dir")
    return f"{table.rstrip('/')}.log"


def _mark_booked(spark: SparkSession, log_dir: str, run_id: str) -> None:
    spark.range(1).select(F.lit(run_id).alias("run_id")).write.mode("append").parquet(f"{log_dir}/booked")


def _finish_trade_loads(spark: SparkSession, booked_table: Location, log_dir: str) -> list[DataFrame]:
    """Book what interrupted loads have logged but not appended; return the rows, load by load."""
    if not path_exists(spark, f"{log_dir}/rows"):
        return []
    runs = spark.read.schema("account_id bigint, run_id string").parquet(f"{log_dir}/rows").select("run_id").distinct()
    if path_exists(spark, f"{log_dir}/booked"):
        runs = runs.join(spark.read.schema("run_id string").parquet(f"{log_dir}/booked"), "run_id", "left_anti")
    finished = []
    for run_id in sorted(r["run_id"] for r in runs.collect()):
        run_log = f"{log_dir}/rows/run_id={run_id}"
        # Without this mark the load died while logging, before it booked anything.
        if path_exists(spark, f"{run_log}/_SUCCESS"):
            logged = spark.read.schema(TRADE_TABLE).parquet(run_log)
            rest = trades_left_to_book(logged, read_stored(spark, booked_table, TRADE_TABLE)).checkpoint()
            append_rows(rest, booked_table)
            finished.append(rest)
        _mark_booked(spark, log_dir, run_id)
    return finished


def daily_screen(spark: SparkSession, landed: DataFrame, asset: DataFrame, watchlist: DataFrame,
                 price_table: Location, indicator_table: Location, as_of: dt.date | str,
                 rejects_location: Location | None = None) -> DataFrame:
    """The daily run: load new bars, append new snapshots, screen and compose one digest per watchlist.

    Screens read the unrounded snapshot of stored plus newly loaded bars dated
    on or before ``as_of``; the rounded snapshot goes to the indicator history.
    """
    load_prices(spark, landed, asset, price_table, rejects_location)
    prices = read_stored(spark, price_table, PRICE_TABLE).where(F.col("date") <= F.lit(as_of).cast("date"))
    snapshot = latest_indicators(prices).checkpoint()
    append_indicator_rows(spark, round_indicators(snapshot), indicator_table)
    watched = watched_snapshot(watchlist_positions(watchlist), asset, snapshot)
    return daily_digest(watched, watchlist, as_of)


def replay_daily_runs(spark: SparkSession, landed: DataFrame, asset: DataFrame, price_table: Location,
                      indicator_table: Location, run_dates: list[dt.date], log_dir: str | None = None) -> DataFrame:
    """Replay the daily load and indicator run for each date, strictly in order.

    Run D loads the rows landed before D + 1 day that earlier runs have not seen
    (a row seen earlier was either stored, lost to a stored bar, or rejected, so
    seeing it again changes nothing), then appends each asset's rounded snapshot
    of bars dated on or before D when new.  Returns every appended indicator row
    with its ``run_date``.

    With ``log_dir`` each run writes its new rows under ``run_date=D`` before it
    appends them.  A restarted replay skips the runs already logged, appends what
    the last of them may have left, and reads its result from the log.
    """
    if not run_dates:
        raise ValueError("no run dates given")
    appended = []
    previous_cutoff = last_log = None
    for run_date in sorted(run_dates):
        cutoff = F.lit(run_date + dt.timedelta(days=1)).cast("timestamp_ntz")
        window = landed.where(F.col("landed_at") < cutoff)
        if previous_cutoff is not None:
            window = window.where(F.col("landed_at") >= previous_cutoff)
        previous_cutoff = cutoff
        run_log = f"{log_dir}/run_date={run_date.isoformat()}" if log_dir else None
        if run_log and path_exists(spark, f"{run_log}/_SUCCESS"):
            last_log = run_log
            continue
        if last_log:
            append_indicator_rows(spark, spark.read.parquet(last_log), indicator_table)
            last_log = None
        load_prices(spark, window, asset, price_table)
        prices = read_stored(spark, price_table, PRICE_TABLE).where(F.col("date") <= F.lit(run_date))
        snapshot = round_indicators(latest_indicators(prices))
        if run_log:
            new_indicators(snapshot, read_stored(spark, indicator_table, INDICATOR_TABLE)).write.mode("overwrite").parquet(run_log)
            append_rows(spark.read.parquet(run_log).select(*INDICATOR_COLUMNS), indicator_table)
            continue
        new = append_indicator_rows(spark, snapshot, indicator_table)
        appended.append(new.select(F.lit(run_date).alias("run_date"), "asset_id", "date", "sma_5", "sma_10", "rsi"))
    if last_log:
        append_indicator_rows(spark, spark.read.parquet(last_log), indicator_table)
    if log_dir:
        logged = spark.read.schema(REPLAY_LOG).parquet(log_dir)
        return logged.select("run_date", "asset_id", "date", "sma_5", "sma_10", "rsi")
    out = appended[0]
    for df in appended[1:]:
        out = out.unionByName(df)
    return out


REPLAY_LOG = "asset_id bigint, date date, sma_5 decimal(10,2), sma_10 decimal(10,2), rsi decimal(5,2), run_date date"


def staged_rows(landed: DataFrame) -> DataFrame:
    """Cleaned vendor bars for staging: normalised, rows missing a date, price or volume dropped.

    Prices are not rounded here and repeated rows stay.
    """
    return normalize_bars(landed).na.drop("any", subset=["date", "close_price", "open_price", "high_price",
                                                         "low_price", "volume"])


def stage_vendor_bars(landed: DataFrame, staged_dir: str) -> DataFrame:
    """Extract job: write cleaned bars as one CSV (with header) per ticker, replacing only those tickers."""
    rows = staged_rows(landed)
    write_staged_bars(rows, staged_dir)
    return rows


def watched_snapshot_rows(prices: DataFrame, asset: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Latest unrounded indicators of every watched asset with stored bars, with its ticker.

    Prices are semi-joined to the watched asset ids before the windows, so only
    watched series are shuffled.
    """
    watched = asset.select("asset_id", "ticker").join(watched_tickers(watchlist), "ticker", "left_semi")
    watched_prices = prices.join(watched.select("asset_id"), "asset_id", "left_semi")
    snap = latest_indicators(watched_prices)
    return snap.join(watched, "asset_id").select("asset_id", "ticker", "date", "sma_5", "sma_10", "rsi")


def indicator_snapshot_export(prices: DataFrame, asset: DataFrame, watchlist: DataFrame, path: str) -> DataFrame:
    """Indicator extract job: write the watched assets' snapshot as one CSV with a header, replacing the last."""
    snap = watched_snapshot_rows(prices, asset, watchlist)
    write_snapshot_csv(snap, path)
    return snap


def screen_snapshot_file(spark: SparkSession, snapshot_path: str, watchlist: DataFrame,
                         as_of: dt.date | str) -> DataFrame:
    """Screening job: read a snapshot CSV, screen it and compose the digest for each watchlist."""
    snap = read_snapshot_csv(spark, snapshot_path)
    watched = watched_snapshot_by_ticker(watchlist_positions(watchlist), snap)
    return daily_digest(watched, watchlist, as_of)
