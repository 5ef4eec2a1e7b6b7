"""Values at the edge of what loads accept, and recovery of a trade batch that was half booked."""

import decimal
import os

from pyspark.sql import functions as F

from screenlake.functions.dates import canonical_time, day_first_date
from screenlake.functions.numeric import to_bigint_if_whole
from screenlake.plans import reports
from screenlake.schemas import BROKER_EXPORT_TEXT, TRADE_TABLE
from screenlake.sources.broker import read_broker_exports
from screenlake.sources.staged import read_staged_bars
from screenlake.sources.vendor import read_vendor_history_files
from screenlake.streaming.ingest import process_trade_batch


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_line_end_is_part_of_a_date_or_time(spark):
    row = spark.createDataFrame([("05-01-2024\n", "09:05\n", "05-01-2024", "09:05")], "a string, b string, c string, d string")
    got = row.select(day_first_date("a"), canonical_time("b"), day_first_date("c").cast("string"), canonical_time("d")).first()
    assert tuple(got) == (None, None, "2024-01-05", "09:05:00")


def test_volume_beyond_bigint_is_not_altered(spark):
    row = spark.createDataFrame([(2.0**63, -(2.0**63), 2.0**62, float("nan"))], "a double, b double, c double, d double")
    assert tuple(row.select(*(to_bigint_if_whole(c) for c in "abcd")).first()) == (None, -(2**63), 2**62, None)


def test_tickers_with_special_characters_come_from_file_names(spark, scratch):
    names = ["^GSPC", "A B", "C+D", "E%F"]
    for name in names:
        write(f"{scratch}/h/{name}_20240105.csv", "Date,Open,High,Low,Close,Volume\n2024-01-02 00:00:00-05:00,1,1,1,1,1\n")
    found = read_vendor_history_files(spark, f"{scratch}/h").select("ticker").collect()
    assert {r.ticker for r in found} == set(names)


def test_staged_fractional_volume_is_not_rounded(spark, scratch):
    write(f"{scratch}/s/staging_A.csv", "d,c,o,h,l,v,t\n2024-01-02,1,1,1,1,900.5,A\n2024-01-03,1,1,1,1,900.0,A\n")
    assert [r.volume for r in read_staged_bars(spark, f"{scratch}/s").orderBy("date").collect()] == [None, 900]


def test_export_of_another_width_fails_whatever_the_session_says(spark, scratch):
    write(f"{scratch}/e/42.csv", ",".join("h" * 20) + "\n" + ",".join("x" * 20) + "\n")
    exports = read_broker_exports(spark, f"{scratch}/e")
    before = spark.conf.get("spark.sql.csv.parser.columnPruning.enabled")
    spark.conf.set("spark.sql.csv.parser.columnPruning.enabled", "true")
    try:
        exports.select("account_id").collect()
        failed = False
    except Exception as error:
        failed = "MALFORMED" in str(error).upper()
    finally:
        spark.conf.set("spark.sql.csv.parser.columnPruning.enabled", before)
    assert failed


def test_replay_books_the_trades_that_a_crash_left_out(spark, scratch):
    """Three fills, two of them equal, of which one was booked before the crash."""
    cells = {"trade_date": "05-01-2024", "trade_time": "09:05", "isin": "XS0000000001", "quantity": "10", "price": "12.5", "value": "-125.0", "fee": "-2.0"}
    names = BROKER_EXPORT_TEXT.fieldNames()
    fills = [{**cells, "quantity": q} for q in ("10", "10", "7")]
    batch = spark.createDataFrame([(42, *(fill.get(name) for name in names)) for fill in fills], "account_id long, " + ", ".join(f"{n} string" for n in names))
    asset = spark.createDataFrame([(1, "AAA", "XS0000000001")], "asset_id long, ticker string, isin string")
    clean, crashed = f"{scratch}/clean", f"{scratch}/crashed"
    for table in (clean, crashed):
        spark.createDataFrame([], TRADE_TABLE).write.parquet(table)
    process_trade_batch(spark, batch, 0, asset, clean, f"{scratch}/state")
    whole = spark.read.parquet(clean).collect()
    assert len(whole) == 3 and whole[0].price == decimal.Decimal("12.50")
    spark.read.parquet(clean).where(F.col("quantity") == 10).limit(1).write.mode("append").parquet(crashed)
    for _ in range(2):
        process_trade_batch(spark, batch, 0, asset, crashed, f"{scratch}/state")
        assert sorted(map(str, spark.read.parquet(crashed).collect())) == sorted(map(str, whole))


def test_report_date_does_not_follow_the_data():
    assert reports.daily_digest.__defaults__ == (reports.BUSINESS_DATE,)
