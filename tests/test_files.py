import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from screenlake.operators.signals import watchlist_positions
from screenlake.schemas import VENDOR_BARS
from screenlake.sources.snapshot_csv import read_snapshot_csv, write_snapshot_csv
from screenlake.sources.staged import read_staged_bars, read_staged_folders, write_staged_bars
from screenlake.sources.vendor import read_landed_batches, read_vendor_history_files, union_batches
from screenlake.sources.watchlist import read_watchlist_files
from tests.helpers import money, multiset

STAGED = "date date, close_price double, open_price double, high_price double, low_price double, volume double, ticker string"


def test_staged_write_replaces_only_written_tickers(spark, scratch):
    folder = f"{scratch}/staged"
    first = spark.createDataFrame([(dt.date(2024, 3, 4), 1.5, 1.0, 2.0, 0.5, 10.0, "A"),
                                   (dt.date(2024, 3, 4), 3.0, 3.0, 3.0, 3.0, 30.0, "B b")], STAGED)
    second = spark.createDataFrame([(dt.date(2024, 3, 5), 1.25, 1.0, 2.0, 0.5, 11.0, "A"),
                                    (dt.date(2024, 3, 4), 1.125, 1.0, 2.0, 0.5, 12.0, "A")], STAGED)
    write_staged_bars(first, folder)
    write_staged_bars(second, folder)
    back = read_staged_folders(spark, folder).collect()
    assert multiset(back) == multiset(second.collect() + [first.collect()[1]])
    files = [os.path.join(folder, d, f) for d in os.listdir(folder) if d.startswith("staged_ticker=")
             for f in os.listdir(os.path.join(folder, d)) if f.endswith(".csv")]
    assert len(files) == 2
    a_file = next(f for f in files if "staged_ticker=A" in f)
    with open(a_file) as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "date,close_price,open_price,high_price,low_price,volume,ticker"
    assert [line.split(",")[0] for line in lines[1:]] == ["2024-03-04", "2024-03-05"]


def test_staging_files_by_pattern_with_null_token(spark, scratch):
    # Invented staged files, plus a file that does not match the pattern.
    os.makedirs(scratch, exist_ok=True)
    with open(f"{scratch}/staging_AAA.csv", "w") as f:
        f.write("date,close_price,open_price,high_price,low_price,volume,ticker\n"
                "2024-03-04,10.505,1,1,1,1000,AAA\n2024-03-05,NULL,1,1,1,NULL,AAA\n2024-03-05,NULL,1,1,1,NULL,AAA\n")
    with open(f"{scratch}/other.csv", "w") as f:
        f.write("date,close_price\n2024-01-01,1\n")
    rows = read_staged_bars(spark, scratch).collect()
    assert len(rows) == 3
    assert (rows[0].close_price, rows[0].volume) == (money(10.51), 1000)
    assert rows[1].close_price is None and rows[1].volume is None


def test_snapshot_csv_missing_forms_read_as_null(spark, scratch):
    path = f"{scratch}/snap.csv"
    os.makedirs(path)
    with open(f"{path}/part-0.csv", "w") as f:
        f.write("date,sma_5,sma_10,rsi,ticker\n2024-01-15,18.0,,100.0,UP\n2024-01-15,NULL,NaN,81.25000000000001,TIE\n")
    rows = read_snapshot_csv(spark, path).collect()
    assert (rows[0].sma_10, rows[1].sma_5, rows[1].sma_10) == (None, None, None)
    assert rows[1].rsi == 81.25000000000001 and rows[0].asset_id is None


def test_snapshot_csv_overwrite_round_trip(spark, scratch):
    path = f"{scratch}/snap"
    df1 = spark.createDataFrame([(1, "A", dt.date(2024, 1, 1), 1.0, None, 0.1 + 0.2)],
                                "asset_id long, ticker string, date date, sma_5 double, sma_10 double, rsi double")
    df2 = spark.createDataFrame([(2, "B", dt.date(2024, 1, 2), 2.5, 1e-7, None)], df1.schema)
    write_snapshot_csv(df1, path)
    write_snapshot_csv(df2, path)
    back = read_snapshot_csv(spark, path).collect()
    assert [(r.asset_id, r.ticker, r.sma_5, r.sma_10, r.rsi) for r in back] == [(2, "B", 2.5, 1e-7, None)]


def test_watchlist_files(spark, scratch):
    # Invented watchlists: repeats, a null entry and an empty list.
    for wid, tickers in {11: ["B", "A", "B", None, "a "], 12: []}.items():
        with open(f"{scratch}/{wid}.json", "w") as f:
            json.dump({"tickers": tickers}, f, indent=2)
    pos = sorted(tuple(r) for r in watchlist_positions(read_watchlist_files(spark, scratch)).collect())
    assert pos == [(11, "A", 1), (11, "B", 0), (11, "a ", 4)]


def test_vendor_history_ticker_from_file_name(spark, scratch):
    with open(f"{scratch}/AAA.DE_20240306.csv", "w") as f:
        f.write("ts,open,high,low,close,volume,dividends,stock_splits\n"
                "2024-03-05 00:00:00+01:00,10.1,10.9,10.0,NaN,1200,,0\n2024-03-04 00:00:00+01:00,9.9,10.2,9.8,,1000.0,0,0\n")
    rows = read_vendor_history_files(spark, scratch).collect()
    assert [r.ticker for r in rows] == ["AAA.DE", "AAA.DE"]
    assert rows[0].close is None and rows[1].close is None and rows[1].volume == 1000.0


def test_union_by_name_keeps_duplicates_and_nan(spark, scratch):
    rows = [("2024-03-04 00:00:00+01:00", 1.0, 2.0, 0.5, float("nan"), 10.0, 0.0, 0.0, "A", dt.datetime(2024, 3, 5))] * 2
    df = spark.createDataFrame(rows, VENDOR_BARS)
    df.write.parquet(f"{scratch}/a")
    df.select(*reversed(df.columns)).write.parquet(f"{scratch}/b")
    out = read_landed_batches(spark, [f"{scratch}/a", f"{scratch}/b"]).select(*VENDOR_BARS.fieldNames())
    assert multiset(out.collect()) == multiset(rows * 2)
    assert union_batches([df, df.select(*reversed(df.columns))]).count() == 4
    assert out.where(F.isnan("close")).count() == 4


@pytest.fixture(params=["true", "false"])
def csv_pruning(spark, request):
    key = "spark.sql.csv.parser.columnPruning.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, request.param)
    yield request.param
    spark.conf.set(key, before)


def test_wide_and_narrow_files_read_under_either_pruning_setting(spark, scratch, csv_pruning):
    with open(f"{scratch}/AAA.DE_20240306.csv", "w") as f:
        f.write("ts,open,high,low,close,volume,dividends,stock_splits,ticker\n"
                "2024-03-05 00:00:00+01:00,10.1,10.9,10.0,10.5,1200,0,0,AAA.DE\n")
    (bar,) = read_vendor_history_files(spark, scratch).collect()
    assert (bar.ticker, bar.open, bar.close, bar.volume) == ("AAA.DE", 10.1, 10.5, 1200.0)
    path = f"{scratch}/snap.csv"
    os.makedirs(path)
    with open(f"{path}/part-0.csv", "w") as f:
        f.write("date,sma_5,sma_10,rsi,ticker\n2024-01-15,18.0,,100.0,UP\n")
    (row,) = read_snapshot_csv(spark, path).collect()
    assert (row.ticker, row.sma_5, row.sma_10, row.rsi, row.asset_id) == ("UP", 18.0, None, 100.0, None)


def test_history_files_feed_a_price_load(spark, scratch):
    from screenlake.plans import jobs
    from screenlake.schemas import PRICE_TABLE
    os.makedirs(f"{scratch}/landing")
    with open(f"{scratch}/landing/AAA.DE_20240306.csv", "w") as f:
        f.write("ts,open,high,low,close,volume,dividends\n2024-03-05 00:00:00+01:00,10.1,10.9,10.0,10.505,1200,0\n")
    bars = read_vendor_history_files(spark, f"{scratch}/landing", with_landing_time=True)
    assert bars.columns[-1] == "landed_at" and bars.first().landed_at is not None
    asset = spark.createDataFrame([(1, "AAA.DE", "XS1")], "asset_id long, ticker string, isin string")
    table = f"{scratch}/price"
    spark.createDataFrame([], PRICE_TABLE).write.parquet(table)
    (row,) = jobs.load_prices(spark, bars, asset, table).collect()
    assert (row.asset_id, row.date, row.close_price) == (1, dt.date(2024, 3, 5), money(10.51))


def test_written_text_keeps_its_spaces(spark, scratch):
    rows = [(dt.date(2024, 3, 4), 1.0, 1.0, 1.0, 1.0, 1.0, " padded ")]
    write_staged_bars(spark.createDataFrame(rows, STAGED), f"{scratch}/staged")
    assert [r.ticker for r in read_staged_folders(spark, f"{scratch}/staged").collect()] == [" padded "]
    snap = spark.createDataFrame([(1, " X ", dt.date(2024, 1, 1), 1.0, 2.0, 3.0)],
                                 "asset_id long, ticker string, date date, sma_5 double, sma_10 double, rsi double")
    write_snapshot_csv(snap, f"{scratch}/snap")
    assert [r.ticker for r in read_snapshot_csv(spark, f"{scratch}/snap").collect()] == [" X "]
