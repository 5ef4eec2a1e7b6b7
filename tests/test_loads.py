import datetime as dt
import os

from screenlake.plans import jobs
from screenlake.schemas import INDICATOR_TABLE, PRICE_TABLE, VENDOR_BARS
from tests.helpers import money


def bar(ticker, day, close, landed=dt.datetime(2024, 3, 6, 5)):
    return (f"{day.isoformat()} 00:00:00+01:00", 1.0, 1.0, 1.0, close, 100.0, 0.0, 0.0, ticker, landed)


def setup_tables(spark, scratch):
    asset = spark.createDataFrame([(1, "AAA.DE", "XS1"), (2, "BBB", "XS2")], "asset_id long, ticker string, isin string")
    prices = f"{scratch}/price"
    spark.createDataFrame([(dt.date(2024, 3, 4), money(10), money(1), money(1), money(1), 100, 1)],
                          PRICE_TABLE).write.parquet(prices)
    history = f"{scratch}/indicator"
    spark.createDataFrame([], INDICATOR_TABLE).write.parquet(history)
    return asset, prices, history


def test_incremental_price_rules(spark, scratch):
    asset, prices, _ = setup_tables(spark, scratch)
    landed = spark.createDataFrame([
        bar("AAA.DE", dt.date(2024, 3, 4), 99.0),
        bar("AAA.DE", dt.date(2024, 3, 1), 9.0, dt.datetime(2024, 3, 20)),
        bar("BBB", dt.date(2024, 3, 4), 5.0),
        bar("AAA.DE", dt.date(2024, 3, 5), 10.60, dt.datetime(2024, 3, 7)),
        bar("AAA.DE", dt.date(2024, 3, 5), 10.51, dt.datetime(2024, 3, 6)),
        bar("ZZZ", dt.date(2024, 3, 4), 1.0),
    ], VENDOR_BARS)
    rejects = f"{scratch}/rejects"
    first = {(r.asset_id, r.date): r.close_price for r in
             jobs.load_prices(spark, landed, asset, prices, rejects_location=rejects).collect()}
    assert first == {(1, dt.date(2024, 3, 1)): money(9), (2, dt.date(2024, 3, 4)): money(5),
                     (1, dt.date(2024, 3, 5)): money(10.51)}
    assert jobs.load_prices(spark, landed, asset, prices, rejects_location=rejects).count() == 0
    stored = {(r.asset_id, r.date): r.close_price for r in spark.read.parquet(prices).collect()}
    assert stored[(1, dt.date(2024, 3, 4))] == money(10)
    rej = spark.read.parquet(rejects).collect()
    assert [(r.ticker, r.reason) for r in rej] == [("ZZZ", "unknown_ticker")] * 2
    assert len({r.run_id for r in rej}) == 2


def test_indicator_snapshot_probes_the_history(spark, scratch):
    asset, prices, history = setup_tables(spark, scratch)
    first = jobs.load_indicators(spark, prices, history).collect()
    assert [(r.asset_id, r.date, r.sma_5, r.rsi) for r in first] == [(1, dt.date(2024, 3, 4), None, None)]
    assert jobs.load_indicators(spark, prices, history).count() == 0


def test_backfill_appends_every_missing_row_once(spark, scratch):
    from tests.helpers import prices_df
    prices = f"{scratch}/p"
    prices_df(spark, {1: [float(x) for x in range(10, 25)]}).write.parquet(prices)
    history = f"{scratch}/h"
    spark.createDataFrame([], INDICATOR_TABLE).write.parquet(history)
    assert jobs.indicator_backfill(spark, prices, history).count() == 15
    assert jobs.indicator_backfill(spark, prices, history).count() == 0
    assert spark.read.parquet(history).where("rsi = 100.00").count() == 9


def test_daily_screen_appends_and_composes_digests(spark, scratch):
    asset, prices, history = setup_tables(spark, scratch)
    watchlist = spark.createDataFrame([(7, ["AAA.DE", "BBB", "AAA.DE"]), (8, [])],
                                      "watchlist_id long, tickers array<string>")
    landed = spark.createDataFrame([bar("AAA.DE", dt.date(2024, 3, 5), 11.0), bar("BBB", dt.date(2024, 3, 5), 5.0)],
                                   VENDOR_BARS)
    digest = {r.watchlist_id: r for r in jobs.daily_screen(spark, landed, asset, watchlist, prices, history,
                                                           dt.date(2024, 3, 5)).collect()}
    assert set(digest) == {7, 8}
    assert digest[7].subject == "Assets to watch for March 05, 2024"
    assert digest[7].bullish == "None" and digest[8].oversold == "None"
    assert spark.read.parquet(prices).count() == 3
    assert spark.read.parquet(history).count() == 2


def test_replay_runs_in_order_and_matches_one_load(spark, scratch):
    asset, prices, history = setup_tables(spark, scratch)
    days = [dt.date(2024, 3, d) for d in (5, 6, 7, 8)]
    landed = spark.createDataFrame([bar("AAA.DE", d, 10.0 + i, dt.datetime(d.year, d.month, d.day, 18))
                                    for i, d in enumerate(days)]
                                   + [bar("AAA.DE", days[1], 50.0, dt.datetime(2024, 3, 8, 18))], VENDOR_BARS)
    out = jobs.replay_daily_runs(spark, landed, asset, prices, history, days).collect()
    assert sorted((r.run_date, r.date) for r in out) == [(d, d) for d in days]
    once = f"{scratch}/once"
    spark.read.parquet(f"{scratch}/price").limit(0).write.parquet(once)
    spark.createDataFrame([(dt.date(2024, 3, 4), money(10), money(1), money(1), money(1), 100, 1)],
                          PRICE_TABLE).write.mode("append").parquet(once)
    jobs.load_prices(spark, landed, asset, once)
    cols = ["asset_id", "date", "close_price"]
    assert sorted(spark.read.parquet(prices).select(*cols).collect()) == sorted(spark.read.parquet(once).select(*cols).collect())


def test_replay_resumes_from_its_log(spark, scratch):
    asset, prices, history = setup_tables(spark, scratch)
    days = [dt.date(2024, 3, d) for d in (5, 6, 7, 8)]
    landed = spark.createDataFrame([bar("AAA.DE", d, 10.0 + i, dt.datetime(d.year, d.month, d.day, 18))
                                    for i, d in enumerate(days)], VENDOR_BARS)
    log = f"{scratch}/log"
    first = jobs.replay_daily_runs(spark, landed, asset, prices, history, days[:2], log_dir=log).collect()
    assert sorted(r.run_date for r in first) == days[:2]
    full = jobs.replay_daily_runs(spark, landed, asset, prices, history, days, log_dir=log).collect()
    assert sorted((r.run_date, r.date) for r in full) == [(d, d) for d in days]
    assert spark.read.parquet(history).count() == 4


def test_replay_appends_what_a_logged_run_left(spark, scratch):
    asset, prices, history = setup_tables(spark, scratch)
    days = [dt.date(2024, 3, d) for d in (5, 6)]
    landed = spark.createDataFrame([bar("AAA.DE", d, 10.0, dt.datetime(d.year, d.month, d.day, 18)) for d in days],
                                   VENDOR_BARS)
    log = f"{scratch}/log"
    jobs.replay_daily_runs(spark, landed, asset, prices, history, days[:1], log_dir=log)
    # As if the run had died between its log and its append.
    lost = f"{scratch}/lost"
    spark.createDataFrame([], INDICATOR_TABLE).write.parquet(lost)
    out = jobs.replay_daily_runs(spark, landed, asset, prices, lost, days, log_dir=log).collect()
    assert sorted(r.date for r in out) == days
    assert sorted(r.date for r in spark.read.parquet(lost).collect()) == days


def write_text(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_staged_files_load_once_with_reasons(spark, scratch):
    asset, prices, _ = setup_tables(spark, scratch)
    staged = f"{scratch}/staged"
    write_text(staged, "staging_AAA.DE.csv", """d,c,o,h,l,v,t
2024-03-04,99.0,1.0,1.0,1.0,5.0,AAA.DE
2024-03-05,10.505,1.0,1.0,1.0,900.0,AAA.DE
2024-03-05,10.6,1.0,1.0,1.0,900.0,AAA.DE
2024-03-06,10.0,1.0,1.0,1.0,900.5,AAA.DE
2024-03-07,NULL,1.0,1.0,1.0,900.0,AAA.DE
2024-03-08,100000000.0,1.0,1.0,1.0,900.0,AAA.DE
""")
    write_text(staged, "staging_aaa.de.csv", "d,c,o,h,l,v,t\n2024-03-05,1.0,1.0,1.0,1.0,1.0,aaa.de\n")
    write_text(staged, "notes.csv", "d,c,o,h,l,v,t\n2024-03-11,1.0,1.0,1.0,1.0,1.0,AAA.DE\n")
    rejects = f"{scratch}/rejects"
    new = jobs.load_staged_prices(spark, staged, asset, prices, rejects).collect()
    assert [tuple(r) for r in new] == [(dt.date(2024, 3, 5), money("10.51"), money(1), money(1), money(1), 900, 1)]
    assert sorted((r.ts, r.reason) for r in spark.read.parquet(rejects).collect()) == [
        ("2024-03-05", "unknown_ticker"), ("2024-03-06", "volume_invalid"), ("2024-03-07", "incomplete"),
        ("2024-03-08", "price_out_of_range")]
    assert jobs.load_staged_prices(spark, staged, asset, prices).count() == 0


def test_snapshot_file_loads_once_with_reasons(spark, scratch):
    _, _, history = setup_tables(spark, scratch)
    asset = spark.createDataFrame([(1, "AAA.DE", "XS1"), (2, "BBB", "XS2"), (3, "BBB", "XS3")],
                                  "asset_id long, ticker string, isin string")
    write_text(f"{scratch}/snapshot", "indicators.csv", """date,sma_5,sma_10,rsi,ticker
2024-03-05,10.505,NaN,33.335,AAA.DE
2024-03-05,11.0,9.0,50.0,AAA.DE
2024-03-05,,NULL,NaN,BBB
2024-03-05,1.0,1.0,1.0,bbb
""")
    rejects = f"{scratch}/rejects"
    new = jobs.load_snapshot_file(spark, f"{scratch}/snapshot", asset, history, rejects).collect()
    day = dt.date(2024, 3, 5)
    assert sorted(map(tuple, new), key=lambda r: r[-1]) == [
        (day, money("10.51"), None, money("33.34"), 1), (day, None, None, None, 2), (day, None, None, None, 3)]
    assert [(r.ticker, r.reason) for r in spark.read.parquet(rejects).collect()] == [("bbb", "unknown_ticker")]
    assert jobs.load_snapshot_file(spark, f"{scratch}/snapshot", asset, history).count() == 0


def test_a_backfill_from_new_bars_equals_a_full_one(spark, scratch):
    from tests.helpers import price_rows, weekdays
    days = weekdays(dt.date(2024, 1, 2), 60)
    bars = {(a, day): row for a in (1, 2, 3) for day, row in zip(days, price_rows(a, [10 + (k * (a + 3)) % 7 for k in range(60)]))}
    # Asset 1 gains a late bar in the middle and a last one, asset 2 a first one, asset 3 nothing.
    late = [bars.pop(key) for key in ((1, days[30]), (1, days[59]), (2, days[0]))]
    histories = []
    for name in ("full", "changed"):
        prices, history = f"{scratch}/{name}/prices", f"{scratch}/{name}/history"
        spark.createDataFrame(list(bars.values()), PRICE_TABLE).write.parquet(prices)
        spark.createDataFrame([], INDICATOR_TABLE).write.parquet(history)
        jobs.indicator_backfill(spark, prices, history)
        new = spark.createDataFrame(late, PRICE_TABLE)
        new.write.mode("append").parquet(prices)
        added = jobs.indicator_backfill(spark, prices, history, changed=new if name == "changed" else None)
        histories.append(sorted(map(tuple, added.collect()), key=str))
    assert len(histories[0]) == 3 and histories[0] == histories[1]


def test_a_series_since_a_change_equals_the_full_one_from_there(spark):
    from screenlake.operators.indicators import indicator_series, series_since
    from tests.helpers import prices_df
    prices = prices_df(spark, {1: [10 + (k * 5) % 7 for k in range(60)], 2: [3.0] * 20})
    changed = prices.where("asset_id = 1 and date in ('2024-02-20', '2024-03-01')")
    want = indicator_series(prices).where("asset_id = 1 and date >= '2024-02-20'")
    assert sorted(map(tuple, series_since(prices, changed).collect())) == sorted(map(tuple, want.collect()))


def test_a_load_leaves_the_rows_of_a_bucketed_table_in_place(spark, scratch):
    from screenlake.operators.loads import new_prices
    from screenlake.sources.tables import BucketedTable, copy_table, read_stored
    from tests.helpers import prices_df
    from tests.test_plans import plan_of
    table = copy_table(prices_df(spark, {k: [float(x) for x in range(10, 60)] for k in range(1, 20)}),
                       BucketedTable("prices_in_buckets", ("asset_id", "date"), 8, f"{scratch}/buckets"))
    asset = spark.createDataFrame([(1, "AAA.DE", None), (99, "NEW", None)], "asset_id long, ticker string, isin string")
    landed = spark.createDataFrame([bar("AAA.DE", dt.date(2024, 3, 4), 5.0), bar("NEW", dt.date(2024, 3, 4), 6.0)], VENDOR_BARS)
    assert [r.asset_id for r in jobs.load_prices(spark, landed, asset, table).collect()] == [99]
    assert jobs.load_prices(spark, landed, asset, table).count() == 0
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        incoming = prices_df(spark, {1: [1.0, 2.0]})
        plan = plan_of(new_prices(incoming, read_stored(spark, table), (dt.date(2024, 3, 1), dt.date(2024, 3, 8))))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    stored = plan[plan.index("prices_in_buckets") - 1500:]
    assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in stored and "PartitionFilters: [isnotnull(month" in stored
