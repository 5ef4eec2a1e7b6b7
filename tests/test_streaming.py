import datetime as dt
import time

from pyspark.sql import functions as F

from screenlake.operators import indicators as I
from screenlake.plans import jobs
from screenlake.schemas import PRICE_TABLE, TRADE_TABLE, VENDOR_BARS
from screenlake.sources.broker import read_broker_exports
from screenlake.streaming import ingest
from tests.helpers import money, multiset, weekdays
from tests.test_trades import EXPORT, write

TICKERS = {"AAA.DE": 1, "BBB": 2, "CCC": 3}


def landed_rows():
    """Invented landings: daily bars, a correction, a late bar and an unknown ticker."""
    rows = []
    days = weekdays(dt.date(2024, 2, 1), 24)
    for i, d in enumerate(days):
        landed = dt.datetime.combine(d + dt.timedelta(days=1), dt.time(5))
        for t, k in TICKERS.items():
            close = 10 + k + ((i * (k + 2)) % 7) - 3
            if t == "CCC" and i == 10:
                continue
            rows.append((f"{d} 00:00:00+01:00", 1.0, 1.0, 1.0, float(close), 100.0, 0.0, 0.0, t, landed))
        if i > 0:
            prev = days[i - 1]
            rows.append((f"{prev} 00:00:00+01:00", 1.0, 1.0, 1.0, 99.0, 100.0, 0.0, 0.0, "AAA.DE", landed))
    late_day = days[10]
    rows.append((f"{late_day} 00:00:00+01:00", 1.0, 1.0, 1.0, 12.0, 100.0, 0.0, 0.0, "CCC",
                 dt.datetime.combine(days[15], dt.time(6))))
    rows.append((f"{days[3]} 00:00:00+01:00", 1.0, 1.0, 1.0, 12.0, 100.0, 0.0, 0.0, "ZZZ",
                 dt.datetime.combine(days[4], dt.time(6))))
    return rows


def land(spark, rows, folder):
    df = spark.createDataFrame(rows, VENDOR_BARS)
    for d in sorted({r[9].date() for r in rows}):
        df.where(F.to_date("landed_at") == F.lit(d)).repartition(1).write.mode("append").parquet(folder)


def tables(spark, scratch):
    asset = spark.createDataFrame([(v, k, None) for k, v in TICKERS.items()], "asset_id long, ticker string, isin string")
    prices = f"{scratch}/price"
    seed = [(d, money(10 + i % 3), money(1), money(1), money(1), 100, 1)
            for i, d in enumerate(weekdays(dt.date(2024, 1, 10), 12))]
    spark.createDataFrame(seed, PRICE_TABLE).write.parquet(prices)
    return asset, prices


def test_price_stream_restarts_and_equals_one_load(spark, scratch):
    rows = landed_rows()
    asset, prices = tables(spark, scratch)
    cut = sorted({r[9] for r in rows})[12]
    land(spark, [r for r in rows if r[9] < cut], f"{scratch}/landing")
    ingest.incremental_price_ingest(spark, f"{scratch}/landing", asset, prices, f"{scratch}/state",
                                    files_per_batch=2).awaitTermination()
    land(spark, [r for r in rows if r[9] >= cut], f"{scratch}/landing")
    ingest.incremental_price_ingest(spark, f"{scratch}/landing", asset, prices, f"{scratch}/state",
                                    files_per_batch=3).awaitTermination()
    streamed = ingest.appended_bars(spark, f"{scratch}/state").collect()

    once_asset, once_prices = tables(spark, f"{scratch}/once")
    once = jobs.load_prices(spark, spark.createDataFrame(rows, VENDOR_BARS), once_asset, once_prices).collect()
    assert multiset(streamed) == multiset(once)
    assert spark.read.parquet(prices).count() == 12 + len(once)
    assert {r.reason for r in ingest.stream_rejects(spark, f"{scratch}/state").collect()} == {"unknown_ticker"}


def test_replayed_price_batch_appends_nothing_twice(spark, scratch):
    rows = landed_rows()[:9]
    asset, prices = tables(spark, scratch)
    batch = spark.createDataFrame(rows, VENDOR_BARS)
    first = ingest.process_price_batch(spark, batch, 0, asset, prices, f"{scratch}/state").count()
    again = ingest.process_price_batch(spark, batch, 0, asset, prices, f"{scratch}/state").count()
    # Three days of three tickers, the third day cut after two; the correction of day one is ignored.
    assert first == again == 8
    assert spark.read.parquet(prices).count() == 12 + 8


def test_refresh_keeps_latest_snapshot(spark, scratch):
    rows = landed_rows()
    asset, prices = tables(spark, scratch)
    land(spark, rows, f"{scratch}/landing")
    ingest.streaming_indicator_refresh(spark, f"{scratch}/landing", asset, prices, f"{scratch}/state",
                                       files_per_batch=4).awaitTermination()
    current = ingest.current_snapshot(spark, f"{scratch}/state").collect()
    expected = I.latest_indicators(spark.read.parquet(prices)).collect()
    assert multiset(current) == multiset(expected)


def test_refresh_reads_the_price_history_only_once(spark, scratch, monkeypatch):
    rows = landed_rows()
    asset, prices = tables(spark, scratch)
    cut = sorted({r[9] for r in rows})[9]
    latest = ingest.latest_dates_slice
    reads = []
    monkeypatch.setattr(ingest, "latest_dates_slice", lambda df, n: reads.append(any("/price" in f for f in df.inputFiles())) or latest(df, n))
    for some in ([r for r in rows if r[9] < cut], [r for r in rows if r[9] >= cut]):
        land(spark, some, f"{scratch}/landing")
        ingest.streaming_indicator_refresh(spark, f"{scratch}/landing", asset, prices, f"{scratch}/state", files_per_batch=4)
    assert reads[0] and len(reads) > 3 and not any(reads[1:])
    current = ingest.current_snapshot(spark, f"{scratch}/state").collect()
    assert multiset(current) == multiset(I.latest_indicators(spark.read.parquet(prices)).collect())


def test_a_stream_that_goes_on_loads_the_newest_landing_once_it_is_quiet(spark, scratch):
    rows = landed_rows()[:9]
    asset, prices = tables(spark, scratch)
    land(spark, rows, f"{scratch}/landing")
    query = ingest.incremental_price_ingest(spark, f"{scratch}/landing", asset, prices, f"{scratch}/state", available_now=False,
                                            files_per_batch=9, every="1 second", quiet_seconds=2)
    try:
        deadline = time.monotonic() + 90
        while ingest.appended_bars(spark, f"{scratch}/state").count() < 8 and time.monotonic() < deadline:
            time.sleep(1)
    finally:
        query.stop()
    assert ingest.appended_bars(spark, f"{scratch}/state").count() == 8
    # A restart finds the landing done.
    ingest.incremental_price_ingest(spark, f"{scratch}/landing", asset, prices, f"{scratch}/state")
    assert spark.read.parquet(prices).count() == 12 + 8


def brute_force_alerts(seed_rows, appended):
    """Per appended bar, indicators over the bars stored before it landed and dated on or before it."""
    out = []
    for a in appended:
        known = [(d, c) for d, c, aid in seed_rows if aid == a["asset_id"]]
        known += [(b["date"], b["close_price"]) for b in appended
                  if b["asset_id"] == a["asset_id"] and b["landed_at"] <= a["landed_at"]]
        series = sorted(x for x in known if x[0] <= a["date"])
        from tests.test_indicators import brute_force
        sma5, sma10, rsi = brute_force([float(c) for _, c in series])[-1]
        band = "overbought" if rsi is not None and rsi > 70 else "oversold" if rsi is not None and rsi < 30 \
            else "undervalued" if rsi is not None and rsi < 40 else None
        trend = None if sma5 is None or sma10 is None else "bullish" if sma5 > sma10 else "bearish" if sma5 < sma10 else None
        for s in (band, trend):
            if s:
                out.append((a["asset_id"], a["date"], s, rsi, sma5, sma10))
    return out


def test_alerts_match_brute_force_and_ignore_batch_boundaries(spark, scratch):
    rows = landed_rows()
    results = []
    for k, per_batch in enumerate((2, 5)):
        work = f"{scratch}/{k}"
        asset, prices = tables(spark, work)
        land(spark, rows, f"{work}/landing")
        ingest.streaming_signal_alerts(spark, f"{work}/landing", asset, prices, f"{work}/state",
                                       files_per_batch=per_batch).awaitTermination()
        results.append(multiset(ingest.signal_alerts(spark, f"{work}/state").collect()))
        appended = [r.asDict() for r in ingest.read_batch_log(
            spark, f"{work}/state", "appended", ingest.APPENDED_BARS).collect()]
        seed = [(r.date, r.close_price, r.asset_id) for r in spark.read.parquet(prices).collect()
                if (r.asset_id, r.date) not in {(a["asset_id"], a["date"]) for a in appended}]
    assert results[0] == results[1]
    assert results[0] == multiset(brute_force_alerts(seed, appended))
    assert sum(results[0].values()) > 0


def test_trade_stream_restarts_and_equals_one_load(spark, scratch):
    asset = spark.createDataFrame([(1, "AAA.DE", "XS0000000001"), (2, "BBB", "XS0000000002")],
                                  "asset_id long, ticker string, isin string")
    booked = f"{scratch}/booked"
    spark.createDataFrame([], TRADE_TABLE).write.parquet(booked)
    write(f"{scratch}/exports", "41.csv", EXPORT)
    ingest.incremental_trade_ingest(spark, f"{scratch}/exports", asset, booked, f"{scratch}/state").awaitTermination()
    write(f"{scratch}/exports", "42.csv", EXPORT)
    ingest.incremental_trade_ingest(spark, f"{scratch}/exports", asset, booked, f"{scratch}/state").awaitTermination()
    streamed = ingest.appended_trades(spark, f"{scratch}/state").collect()
    once_booked = f"{scratch}/once"
    spark.createDataFrame([], TRADE_TABLE).write.parquet(once_booked)
    once = jobs.load_trades(spark, read_broker_exports(spark, f"{scratch}/exports"), asset, once_booked).collect()
    assert multiset(streamed) == multiset(once) and len(once) == 6


def test_small_exports_share_a_batch_by_size(spark, scratch):
    asset = spark.createDataFrame([(1, "AAA.DE", "XS0000000001"), (2, "BBB", "XS0000000002")],
                                  "asset_id long, ticker string, isin string")
    for account in (41, 42, 43):
        write(f"{scratch}/exports", f"{account}.csv", EXPORT)
    outcomes, batches = [], []
    for size in (1, 1 << 20):
        work = f"{scratch}/{size}"
        spark.createDataFrame([], TRADE_TABLE).write.parquet(f"{work}/booked")
        ingest.incremental_trade_ingest(spark, f"{scratch}/exports", asset, f"{work}/booked", f"{work}/state",
                                        bytes_per_batch=size).awaitTermination()
        outcomes.append(multiset(ingest.appended_trades(spark, f"{work}/state").collect()))
        batches.append(spark.read.parquet(f"{work}/state/appended").select("batch_id").distinct().count())
    assert outcomes[0] == outcomes[1] and sum(outcomes[0].values()) == 9
    assert batches == [3, 1]


def test_landing_split_over_files_is_loaded_whole(spark, scratch):
    """One landing in two files, the better bar in the second: prices and alerts equal those of one file."""
    landed = dt.datetime(2024, 3, 1, 5)
    days = weekdays(dt.date(2024, 2, 1), 12)
    rows = [(f"{d} 00:00:00+01:00", 1.0, 1.0, 1.0, 20.0 + i % 5, 100.0, 0.0, 0.0, "BBB", landed) for i, d in enumerate(days)]
    rows.append((f"{days[3]} 00:00:00+01:00", 1.0, 1.0, 1.0, 11.0, 100.0, 0.0, 0.0, "BBB", landed))
    later = (f"{days[3]} 00:00:00+01:00", 1.0, 1.0, 1.0, 5.0, 100.0, 0.0, 0.0, "BBB", landed + dt.timedelta(days=1))
    outcomes = []
    for name, files in (("whole", [rows]), ("split", [rows[:6], rows[6:]])):
        work = f"{scratch}/{name}"
        asset, prices = tables(spark, work)
        for part in files:
            spark.createDataFrame(part, VENDOR_BARS).coalesce(1).write.mode("append").parquet(f"{work}/landing")
        ingest.streaming_signal_alerts(spark, f"{work}/landing", asset, prices, f"{work}/state")
        # Restarts with a later landing, then with nothing new.
        spark.createDataFrame([later], VENDOR_BARS).write.mode("append").parquet(f"{work}/landing")
        for _ in range(2):
            ingest.streaming_signal_alerts(spark, f"{work}/landing", asset, prices, f"{work}/state")
        outcomes.append((multiset(ingest.appended_bars(spark, f"{work}/state").collect()),
                         multiset(ingest.signal_alerts(spark, f"{work}/state").collect()),
                         multiset(spark.read.parquet(prices).collect())))
    assert outcomes[0] == outcomes[1]
    assert sum(outcomes[0][0].values()) == 12 and outcomes[0][1]
    assert {r.close_price for r in spark.read.parquet(prices).where(F.col("date") == days[3]).collect()} == {money(11)}


def test_one_fetch_of_a_long_history_makes_no_pairs_of_bars(spark):
    """The series seen by a landing is joined once, not once for each of its bars."""
    landed = dt.datetime(2024, 3, 1, 5)
    days = weekdays(dt.date(2020, 1, 1), 1000)
    new = spark.createDataFrame([(1, d, money(10 + i % 9), landed) for i, d in enumerate(days)],
                                "asset_id long, date date, close_price decimal(10,2), landed_at timestamp_ntz")
    stored = spark.createDataFrame([], PRICE_TABLE)
    alerts = ingest.signals_for_new_bars(stored, new)
    series = I.indicator_series(new.selectExpr("date", "close_price", "close_price open_price", "close_price high_price",
                                               "close_price low_price", "1L volume", "asset_id"))
    from screenlake.operators.signals import signal_history
    assert multiset(alerts.collect()) == multiset(signal_history(series).collect())


def test_interrupted_trade_batch_books_the_rest(spark, scratch):
    asset = spark.createDataFrame([(1, "AAA.DE", "XS0000000001"), (2, "BBB", "XS0000000002")],
                                  "asset_id long, ticker string, isin string")
    write(f"{scratch}/exports", "41.csv", EXPORT)
    exports = read_broker_exports(spark, f"{scratch}/exports")
    exports = exports.unionByName(exports)
    booked = f"{scratch}/booked"
    spark.createDataFrame([], TRADE_TABLE).write.parquet(booked)
    full = jobs.load_trades(spark, exports, asset, booked).collect()
    assert jobs.load_trades(spark, exports, asset, booked).count() == 0
    # As if the load had died after booking one of two equal fills.
    halfway = f"{scratch}/halfway"
    spark.createDataFrame(full[:1], TRADE_TABLE).write.parquet(halfway)
    spark.createDataFrame(full, TRADE_TABLE).write.parquet(f"{halfway}.log/rows/run_id=died")
    rest = jobs.load_trades(spark, exports, asset, halfway).collect()
    assert multiset(spark.read.parquet(halfway).select(*TRADE_TABLE.names).collect()) == multiset(full)
    assert len(rest) == len(full) - 1
    assert jobs.load_trades(spark, exports, asset, halfway).count() == 0
