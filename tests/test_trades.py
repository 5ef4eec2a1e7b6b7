import datetime as dt
import os

import pytest

from screenlake.plans import jobs
from screenlake.schemas import TRADE_TABLE
from screenlake.sources.broker import read_broker_exports
from tests.helpers import money

# An invented broker export: positions matter, the header names do not (some are blank on purpose).
EXPORT = """date,time,name,isin,,,quantity,price,,,,value,,,fee,,,,
05-01-2024,09:05,"Alpha, Inc",XS0000000001,,,10,12.345,,,,-123.45,,,-2.00,,,,
05-01-2024,09:05,"Alpha, Inc",XS0000000001,,,10,12.345,,,,-123.45,,,-2.00,,,,
8-1-2024,15:30,Beta,XS0000000002,,,-3,50.00,,,,150.00,,,-1.00,,,,
09-01-2024,10:00,Beta,XS0000000002,,,1,51.00,,,,-51.00,,,,,,,
10-01-2024,10:00,Gamma,XS0000000009,,,1,5.00,,,,-5.00,,,-1.00,,,,
31-02-2024,10:00,Beta,XS0000000002,,,1,51.00,,,,-51.00,,,-1.00,,,,
"""


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write(text)


@pytest.fixture()
def asset(spark):
    return spark.createDataFrame([(1, "AAA.DE", "XS0000000001"), (2, "BBB", "XS0000000002")],
                                 "asset_id long, ticker string, isin string")


def test_trade_load_is_idempotent_and_reports_rejects(spark, scratch, asset):
    write(f"{scratch}/exports", "42.csv", EXPORT)
    booked = f"{scratch}/booked"
    spark.createDataFrame([], TRADE_TABLE).write.parquet(booked)
    exports = read_broker_exports(spark, f"{scratch}/exports")
    assert exports.count() == 6 and {r.account_id for r in exports.collect()} == {42}
    first = jobs.load_trades(spark, exports, asset, booked, rejects_location=f"{scratch}/rejects").collect()
    assert sorted(tuple(r) for r in first) == sorted([
        (dt.date(2024, 1, 5), "09:05:00", 10, money(12.35), money(-123.45), money(2.00), 1, 42),
        (dt.date(2024, 1, 5), "09:05:00", 10, money(12.35), money(-123.45), money(2.00), 1, 42),
        (dt.date(2024, 1, 8), "15:30:00", -3, money(50.00), money(150.00), money(1.00), 2, 42)])
    rejects = sorted(r.reason for r in spark.read.parquet(f"{scratch}/rejects").collect())
    assert rejects == ["invalid_date", "missing_fee", "unknown_isin"]
    assert jobs.load_trades(spark, read_broker_exports(spark, f"{scratch}/exports"), asset, booked).count() == 0
    assert spark.read.parquet(booked).count() == 3


def test_match_key_optionally_includes_the_asset(spark, scratch, asset):
    write(f"{scratch}/exports", "42.csv", EXPORT)
    booked = f"{scratch}/booked"
    spark.createDataFrame([], TRADE_TABLE).write.parquet(booked)
    jobs.load_trades(spark, read_broker_exports(spark, f"{scratch}/exports"), asset, booked)
    later = EXPORT.splitlines()[0] + "\n" + EXPORT.splitlines()[1].replace("XS0000000001", "XS0000000002") + "\n"
    write(f"{scratch}/later", "42.csv", later)
    assert jobs.load_trades(spark, read_broker_exports(spark, f"{scratch}/later"), asset, booked).count() == 0
    added = jobs.load_trades(spark, read_broker_exports(spark, f"{scratch}/later"), asset, booked, match_asset=True)
    assert [r.asset_id for r in added.collect()] == [2]


@pytest.mark.parametrize("change", [lambda line: line + ",", lambda line: line.rsplit(",", 1)[0]])
def test_export_of_another_width_fails(spark, scratch, change):
    lines = EXPORT.splitlines()
    lines[2] = change(lines[2])
    write(f"{scratch}/exports", "7.csv", "\n".join(lines) + "\n")
    with pytest.raises(Exception):
        read_broker_exports(spark, f"{scratch}/exports").select("account_id", "isin").collect()


def test_times_and_dates(spark):
    from screenlake.functions import canonical_time, day_first_date
    # Invented export values, several of them deliberately malformed.
    df = spark.createDataFrame([("9:05", "5-1-2024"), ("09:05:07", "05-01-2024"), ("24:00", "31-02-2024"),
                                ("12:60", "2024-13-01"), ("x", "1-1-24"), ("", ""), ("1:2:3:4", "1-1"),
                                ("23:59:59", "29-02-2024"), ("00:00", "29-02-2023"), (None, None),
                                ("12:30:60", "00-01-2024"), (" 9:05", "01-00-0000")], "t string, d string")
    got = [tuple(r) for r in df.select(canonical_time("t"), day_first_date("d")).collect()]
    assert got == [("09:05:00", dt.date(2024, 1, 5)), ("09:05:07", dt.date(2024, 1, 5)), (None, None),
                   (None, None), (None, None), (None, None), (None, None), ("23:59:59", dt.date(2024, 2, 29)),
                   ("00:00:00", None), (None, None), (None, None), (None, None)]


def test_doubled_quotes_inside_fields(spark, scratch):
    # An invented product name holding quotes and a comma.
    line = '05-01-2024,09:05,"Uledro ""Robotics & AI"", Holdings",XS0000000001,,,10,12.345,,,,-123.45,,,-2.00,,,,'
    write(f"{scratch}/exports", "9.csv", EXPORT.splitlines()[0] + "\n" + line + "\n")
    (row,) = read_broker_exports(spark, f"{scratch}/exports").collect()
    assert row.product == 'Uledro "Robotics & AI", Holdings' and row.isin == "XS0000000001"


def test_fee_fill_keeps_trades_without_fee_and_strict_raises(spark, scratch, asset):
    write(f"{scratch}/exports", "42.csv", EXPORT)
    booked = f"{scratch}/booked"
    spark.createDataFrame([], TRADE_TABLE).write.parquet(booked)
    with pytest.raises(jobs.RejectedRows, match="missing_fee: 1"):
        jobs.load_trades(spark, read_broker_exports(spark, f"{scratch}/exports"), asset, booked, strict=True)
    assert spark.read.parquet(booked).count() == 0
    added = jobs.load_trades(spark, read_broker_exports(spark, f"{scratch}/exports"), asset, booked, fee_fill=0.0)
    assert sorted(r.fee for r in added.collect()) == [money(0), money(1), money(2), money(2)]


def test_account_from_a_partition_folder(spark, scratch):
    write(f"{scratch}/exports/account_id=77", "part-00000-x.csv", EXPORT)
    assert {r.account_id for r in read_broker_exports(spark, f"{scratch}/exports").collect()} == {77}
