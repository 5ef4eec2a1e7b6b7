"""Streaming price and trade ingestion, indicator refresh and signal alerts.

Every stream keeps, under its state folder, the Spark checkpoint plus one log
partition per micro-batch (``batch_id=N``) holding exactly the rows that batch
appends.  A batch first writes its log (unless a complete log already exists),
then appends the log's rows that the table does not hold yet.  A batch replayed
after a crash therefore appends nothing twice and loses nothing, whichever step
it died in.

Price streams take landed files oldest first and treat every landing (the rows
with one ``landed_at``) as a whole, however many files it came in: a batch keeps
back the newest landing it has seen until a later one arrives, the run ends, or
nothing has arrived for a while.

No watermark is used: a late bar is loaded whenever its key is new, as the
batch load does, so no state would ever be safe to drop.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from screenlake.operators.bars import (
    accepted_bars, bar_rejects, check_and_resolve_bars, first_landed_bars, latest_dates_slice, one_bar_per_day,
)
from screenlake.operators.indicators import default_lookback_rows, latest_indicators, with_indicators
from screenlake.operators.loads import bars_not_stored, new_prices, new_trades, trades_left_to_book
from screenlake.operators.signals import signals_met
from screenlake.operators.trades import accepted_trades, check_trades, trade_rejects
from screenlake.plans.jobs import date_bounds
from screenlake.schemas import (
    BROKER_EXPORT_TEXT, PRICE_COLUMNS, PRICE_TABLE, TRADE_COLUMNS, TRADE_TABLE, VENDOR_BARS,
)
from screenlake.sources.broker import account_from_path
from screenlake.sources.tables import Location, append_rows, path_exists, read_stored


def _batch_path(state_dir: str, part: str, batch_id: int) -> str:
    return f"{state_dir}/{part}/batch_id={batch_id}"


def read_batch_log(spark: SparkSession, state_dir: str, part: str, schema) -> DataFrame:
    """All rows logged under ``part`` across batches (an empty frame before the first batch)."""
    path = f"{state_dir}/{part}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _log_once(spark: SparkSession, df_factory: Callable[[], DataFrame], path: str) -> DataFrame:
    """Write a batch's log unless a complete one exists, and return the logged rows."""
    if not path_exists(spark, f"{path}/_SUCCESS"):
        df_factory().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


APPENDED_BARS = T.StructType(PRICE_TABLE.fields + [T.StructField("landed_at", T.TimestampNTZType())])


def process_price_batch(spark: SparkSession, batch: DataFrame, batch_id: int, asset: DataFrame,
                        price_table: Location, state_dir: str) -> DataFrame:
    """Apply the price load rules to one micro-batch; return the rows it appended (with landed_at).

    On a batch's first execution its log holds only keys the table lacked, so the
    log is appended as it is.  A replay (the log was already complete) appends
    only the logged keys the table still lacks.
    """
    log_path = _batch_path(state_dir, "appended", batch_id)
    replay = path_exists(spark, f"{log_path}/_SUCCESS")
    if not replay:
        resolved = check_and_resolve_bars(batch, asset).checkpoint()
        bar_rejects(resolved).write.mode("overwrite").parquet(_batch_path(state_dir, "rejects", batch_id))
        accepted = accepted_bars(resolved)
        stored = read_stored(spark, price_table, PRICE_TABLE)
        new = bars_not_stored(first_landed_bars(accepted), stored, date_bounds(accepted))
        new.select(*PRICE_COLUMNS, "landed_at").write.mode("overwrite").parquet(log_path)
    log = spark.read.schema(APPENDED_BARS).parquet(log_path)
    if replay:
        stored = read_stored(spark, price_table, PRICE_TABLE)
        append_rows(new_prices(log.select(*PRICE_COLUMNS), stored).checkpoint(), price_table)
    else:
        append_rows(log.select(*PRICE_COLUMNS), price_table)
    return log


def price_stream(spark: SparkSession, landed_dir: str, fmt: str = "parquet", schema=VENDOR_BARS,
                 files_per_batch: int = 1) -> DataFrame:
    """Landed vendor files as a stream with an explicit schema, oldest file first."""
    return (spark.readStream.schema(schema).format(fmt).option("maxFilesPerTrigger", files_per_batch)
            .load(landed_dir))


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True, every: str = "1 minute") -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


@dataclass(frozen=True)
class Pace:
    """How a price stream runs: once over what has landed, or on and on.

    One that goes on looks for files ``every`` so often.  After ``quiet_seconds`` without new ones it takes the newest
    landing for complete; rows of it that still arrive are loaded as a later landing.
    """
    available_now: bool = True
    files_per_batch: int = 1
    every: str = "1 minute"
    quiet_seconds: float = 1800


def _run_by_landing(spark: SparkSession, landed_dir: str, state_dir: str, process: Callable[[DataFrame, int], None],
                    pace: Pace) -> StreamingQuery:
    """Stream landed files to ``process(rows, step)``, which gets each landing whole and may be replayed.

    Batch N is step 2N.  Step 2N + 1 is left for the landing that batch N kept back, should nothing follow it.
    With ``available_now`` this returns once everything landed is processed.
    """
    turn, arrived = threading.Lock(), time.monotonic()

    def kept_back(batch_id: int) -> DataFrame:
        return spark.read.schema(VENDOR_BARS).parquet(_batch_path(state_dir, "kept_back", batch_id))

    def release() -> None:
        """Process the landing that the last batch kept back, unless that is done."""
        if path_exists(spark, f"{state_dir}/kept_back"):
            batches = spark.read.schema("ticker string, batch_id int").parquet(f"{state_dir}/kept_back")
            last = batches.agg(F.max("batch_id")).first()[0]
            if last is not None and (pace.available_now or not path_exists(spark, _batch_path(state_dir, "rejects", 2 * last + 1))):
                process(kept_back(last), 2 * last + 1)

    def release_when_quiet(query: StreamingQuery) -> None:
        while query.isActive:
            time.sleep(min(pace.quiet_seconds, 30))
            with turn:
                if query.isActive and time.monotonic() - arrived >= pace.quiet_seconds:
                    release()

    def take_turn(batch: DataFrame, batch_id: int) -> None:
        nonlocal arrived
        with turn:
            handle(batch, batch_id)
            arrived = time.monotonic()

    def handle(batch: DataFrame, batch_id: int) -> None:
        if path_exists(spark, _batch_path(state_dir, "kept_back", batch_id - 1)):
            if path_exists(spark, _batch_path(state_dir, "rejects", 2 * batch_id - 1)):
                # An earlier run ended with these rows; it may have died before it was done with them.
                process(kept_back(batch_id - 1), 2 * batch_id - 1)
            else:
                batch = batch.unionByName(kept_back(batch_id - 1))
        newest = F.lit(batch.agg(F.max("landed_at").cast("string")).first()[0]).cast("timestamp_ntz")
        batch.where(F.col("landed_at") == newest).write.mode("overwrite").parquet(
            _batch_path(state_dir, "kept_back", batch_id))
        process(batch.where(F.col("landed_at").isNull() | (F.col("landed_at") < newest)), 2 * batch_id)

    query = _run(price_stream(spark, landed_dir, files_per_batch=pace.files_per_batch), take_turn,
                 f"{state_dir}/checkpoint", pace.available_now, pace.every)
    if pace.available_now:
        query.awaitTermination()
        release()
    else:
        threading.Thread(target=release_when_quiet, args=(query,), daemon=True).start()
    return query


def incremental_price_ingest(spark: SparkSession, landed_dir: str, asset: DataFrame, price_table: Location,
                             state_dir: str, available_now: bool = True,
                             after_batch: Callable[[DataFrame, int], None] | None = None,
                             files_per_batch: int = 1, **pace) -> StreamingQuery:
    """Stream landed vendor bars into the price table, batch by batch, restartably.

    ``after_batch(appended, batch_id)`` runs once the batch's rows are stored.
    With ``available_now`` the call processes what has landed and returns the
    finished query.  ``pace`` may set ``every`` and ``quiet_seconds`` (see ``Pace``).
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        appended = process_price_batch(spark, batch, batch_id, asset, price_table, state_dir)
        if after_batch is not None:
            after_batch(appended, batch_id)

    return _run_by_landing(spark, landed_dir, state_dir, process, Pace(available_now, files_per_batch, **pace))


def appended_bars(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every bar a price stream has appended so far."""
    return read_batch_log(spark, state_dir, "appended", APPENDED_BARS).select(*PRICE_COLUMNS)


def stream_rejects(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every landed row a price stream has rejected, with its reason."""
    schema = T.StructType([T.StructField("ticker", T.StringType()), T.StructField("ts", T.StringType()),
                           T.StructField("landed_at", T.TimestampNTZType()), T.StructField("reason", T.StringType())])
    return read_batch_log(spark, state_dir, "rejects", schema).select("ticker", "ts", "landed_at", "reason")


# Indicator refresh ---------------------------------------------------------------

def _snapshot_of(prices: DataFrame) -> DataFrame:
    return latest_indicators(prices).select("asset_id", "date", "sma_5", "sma_10", "rsi")


def _recent_bars(spark: SparkSession, state_dir: str, step: int) -> DataFrame:
    """The last ten days of every asset's bars as the steps before this one left them."""
    kept = spark.read.schema("asset_id bigint, batch_id int").parquet(f"{state_dir}/recent")
    last = kept.where(F.col("batch_id") < step).agg(F.max("batch_id")).first()[0]
    return spark.read.schema(PRICE_TABLE).parquet(_batch_path(state_dir, "recent", last))


def streaming_indicator_refresh(spark: SparkSession, landed_dir: str, asset: DataFrame, price_table: Location,
                                state_dir: str, available_now: bool = True,
                                files_per_batch: int = 1, **pace) -> StreamingQuery:
    """Ingest bars as ``incremental_price_ingest`` does and keep every asset's snapshot current.

    The snapshot table is append-only: an initial version of every asset, then,
    per batch, the recomputed snapshots of the assets that gained bars.  The
    current snapshot of an asset is its row from the latest batch.

    A snapshot rests on an asset's last ten days.  These are kept from batch to
    batch, so that only the first start reads the price history.  Stored bars never
    change or go, so a late bar can only add a day to the ten or fall before them.
    """
    lookback = default_lookback_rows()
    initial = _batch_path(state_dir, "snapshot", -1)
    if not path_exists(spark, f"{initial}/_SUCCESS"):
        recent = _batch_path(state_dir, "recent", -1)
        latest_dates_slice(read_stored(spark, price_table, PRICE_TABLE), lookback).write.mode("overwrite").parquet(recent)
        _snapshot_of(spark.read.schema(PRICE_TABLE).parquet(recent)).write.mode("overwrite").parquet(initial)

    def refresh(appended: DataFrame, batch_id: int) -> None:
        if appended.isEmpty():
            return
        path = _batch_path(state_dir, "recent", batch_id)
        known = _recent_bars(spark, state_dir, batch_id).unionByName(appended.select(*PRICE_COLUMNS))
        latest_dates_slice(known, lookback).write.mode("overwrite").parquet(path)
        touched = appended.select("asset_id").distinct()
        recent = spark.read.schema(PRICE_TABLE).parquet(path).join(touched, "asset_id", "left_semi")
        _snapshot_of(recent).write.mode("overwrite").parquet(_batch_path(state_dir, "snapshot", batch_id))

    return incremental_price_ingest(spark, landed_dir, asset, price_table, state_dir, available_now, refresh,
                                    files_per_batch, **pace)


SNAPSHOT_SCHEMA = "asset_id bigint, date date, sma_5 double, sma_10 double, rsi double, batch_id int"


def current_snapshot(spark: SparkSession, state_dir: str) -> DataFrame:
    """Each asset's snapshot from the most recent batch that recomputed it."""
    versions = spark.read.schema(SNAPSHOT_SCHEMA).parquet(f"{state_dir}/snapshot")
    newest = F.max("batch_id").over(Window.partitionBy("asset_id"))
    return (versions.withColumn("_newest", newest).where(F.col("batch_id") == F.col("_newest"))
            .select("asset_id", "date", "sma_5", "sma_10", "rsi"))


# Signal alerts --------------------------------------------------------------------

def signals_for_new_bars(stored: DataFrame, new: DataFrame, lookback: int | None = None) -> DataFrame:
    """Signals raised by each new bar, computed over the bars known when it landed.

    ``stored`` holds the bars stored before the batch (all landed earlier);
    ``new`` holds the batch's appended bars with ``landed_at``.  A new bar sees
    stored bars and the batch's bars that landed no later than it, dated on or
    before it.  All bars of one asset and landing see the same series, so each
    series is computed once.  Only assets with new bars take part, and of their
    stored rows those from the ``lookback`` dates before the earliest new bar
    onward, which is exact.
    """
    lookback = lookback or default_lookback_rows()
    first_new = new.groupBy("asset_id").agg(F.min("date").alias("_first_new"))
    touched = one_bar_per_day(stored.join(first_new, "asset_id"))
    before = latest_dates_slice(touched.where(F.col("date") < F.col("_first_new")), lookback)
    after = touched.where(F.col("date") >= F.col("_first_new"))
    known = (before.unionByName(after).select("asset_id", "date", "close_price",
                                              F.lit(None).cast("timestamp_ntz").alias("landed_at"))
             .unionByName(new.select("asset_id", "date", "close_price", "landed_at")))
    landings = new.select("asset_id", F.col("landed_at").alias("seen_at")).distinct()
    seen = (landings.join(known, "asset_id")
            .where(F.col("landed_at").isNull() | (F.col("landed_at") <= F.col("seen_at")))
            .withColumn("landing", F.struct("asset_id", "seen_at")))
    series = with_indicators(seen, key="landing")
    at_bar = series.where(F.col("landed_at") == F.col("seen_at"))
    return at_bar.select("asset_id", "date", F.explode(signals_met(at_bar)).alias("signal"),
                         "rsi", "sma_5", "sma_10")


ALERT_SCHEMA = "asset_id bigint, date date, signal string, rsi double, sma_5 double, sma_10 double"


def streaming_signal_alerts(spark: SparkSession, landed_dir: str, asset: DataFrame, price_table: Location,
                            state_dir: str, available_now: bool = True, files_per_batch: int = 1, **pace) -> StreamingQuery:
    """Ingest bars and log the signals each appended bar raises, batch by batch."""
    def process(batch: DataFrame, batch_id: int) -> None:
        appended = process_price_batch(spark, batch, batch_id, asset, price_table, state_dir)
        # The table before this batch is the table now without the batch's own keys, which were new.
        before = read_stored(spark, price_table, PRICE_TABLE).join(
            appended.select("asset_id", "date"), ["asset_id", "date"], "left_anti")
        _log_once(spark, lambda: signals_for_new_bars(before, appended), _batch_path(state_dir, "alerts", batch_id))

    return _run_by_landing(spark, landed_dir, state_dir, process, Pace(available_now, files_per_batch, **pace))


def signal_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every alert a signal-alert stream has logged."""
    return read_batch_log(spark, state_dir, "alerts", ALERT_SCHEMA).select(
        "asset_id", "date", "signal", "rsi", "sma_5", "sma_10")


# Trades -----------------------------------------------------------------------------

APPENDED_TRADES = TRADE_TABLE


def process_trade_batch(spark: SparkSession, batch: DataFrame, batch_id: int, asset: DataFrame,
                        booked_table: Location, state_dir: str, match_asset: bool = False) -> DataFrame:
    """Apply the trade load rules to one micro-batch; return the rows it appended.

    A replay after a crash appends the logged trades that the first try left.
    """
    log_path = _batch_path(state_dir, "appended", batch_id)
    replay = path_exists(spark, f"{log_path}/_SUCCESS")
    if not replay:
        checked = check_trades(batch, asset).checkpoint()
        trade_rejects(checked).write.mode("overwrite").parquet(_batch_path(state_dir, "rejects", batch_id))
        accepted = accepted_trades(checked)
        # A batch holds few of all accounts, and only their booked trades can match.
        booked = read_stored(spark, booked_table, TRADE_TABLE).join(
            accepted.select("account_id").distinct(), "account_id", "left_semi")
        new_trades(accepted, booked, match_asset, date_bounds(accepted)).write.mode("overwrite").parquet(log_path)
    log = spark.read.schema(TRADE_TABLE).parquet(log_path).select(*TRADE_COLUMNS)
    if replay:
        append_rows(trades_left_to_book(log, read_stored(spark, booked_table, TRADE_TABLE)).checkpoint(), booked_table)
        return log
    append_rows(log, booked_table)
    return log


def trade_stream(spark: SparkSession, export_dir: str, files_per_batch: int = 1, bytes_per_batch: int | None = None) -> DataFrame:
    """Broker export CSVs as a stream of 19 positional text columns, each export whole within one batch.

    A batch takes ``files_per_batch`` exports or, if ``bytes_per_batch`` is given, as many as have that size together.
    """
    limit = {"maxFilesPerTrigger": files_per_batch} if bytes_per_batch is None else {"maxBytesPerTrigger": bytes_per_batch}
    raw = (spark.readStream.schema(BROKER_EXPORT_TEXT).option("header", True).option("escape", '"').option("mode", "FAILFAST")
           .option("columnPruning", False).options(**limit).csv(export_dir))
    return raw.select(account_from_path().alias("account_id"), *BROKER_EXPORT_TEXT.fieldNames())


def incremental_trade_ingest(spark: SparkSession, export_dir: str, asset: DataFrame, booked_table: Location,
                             state_dir: str, available_now: bool = True, files_per_batch: int = 1,
                             bytes_per_batch: int | None = None) -> StreamingQuery:
    """Stream broker exports into booked trades, restartably, one export per batch unless asked for more.

    Each batch looks its accounts up in the booked trades, so many small exports are best taken by ``bytes_per_batch``.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        process_trade_batch(spark, batch, batch_id, asset, booked_table, state_dir)

    return _run(trade_stream(spark, export_dir, files_per_batch, bytes_per_batch), handle, f"{state_dir}/checkpoint", available_now)


def appended_trades(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every trade a trade stream has appended so far."""
    return read_batch_log(spark, state_dir, "appended", APPENDED_TRADES).select(*TRADE_COLUMNS)
