"""Restated closes on a few invented actions with known answers, and against plain SQL."""

import datetime as dt

import pytest

from screenlake.operators.restatement import corporate_actions, restated_closes
from screenlake.plans import jobs, sql_equivalents as sql
from screenlake.schemas import VENDOR_BARS
from screenlake.sources.tables import read_table
from tests.helpers import multiset, prices_df, weekdays
from tests.test_sql_equivalents import duck


def action(ticker, day, dividend=0.0, split=0.0):
    return f"{day} 00:00:00+01:00", 1.0, 1.0, 1.0, 1.0, 1.0, dividend, split, ticker, dt.datetime(2024, 2, 1)


def test_earlier_closes_follow_splits_and_dividends(spark):
    days = weekdays(dt.date(2024, 1, 2), 6)
    landed = spark.createDataFrame(
        [action("A", days[2], split=2.0), action("A", days[2], split=2.0), action("A", days[4], dividend=1.0), action("A", days[4], dividend=0.5),
         action("A", days[5], dividend=50.0), action("A", days[5], split=float("nan")), action("B", days[0], dividend=1.0), action("?", days[3], split=9.0),
         ("no date", *action("A", days[5], split=3.0)[1:])], VENDOR_BARS)
    asset = spark.createDataFrame([(1, "A"), (2, "B"), (3, "A")], "asset_id long, ticker string")
    prices = prices_df(spark, {1: [20.0, 20.0, 10.0, 10.0, 9.0, 9.0], 2: [5.0, 5.0]})
    found = sorted(map(tuple, restated_closes(prices, corporate_actions(landed, asset)).collect()))
    # The dividend of 1 on the fifth day is a tenth of the close before it; that of 50 exceeds the close.
    assert [round(row[3], 12) for row in found] == [0.45, 0.45, 0.9, 0.9, 1.0, 1.0, 1.0, 1.0]
    assert [round(row[4], 12) for row in found] == [9.0, 9.0, 9.0, 9.0, 9.0, 9.0, 5.0, 5.0]


def test_dividend_after_a_close_of_zero_is_ignored(spark):
    days = weekdays(dt.date(2024, 1, 2), 3)
    landed = spark.createDataFrame([action("A", days[1], dividend=0.5), action("A", days[2], split=2.0)], VENDOR_BARS)
    asset = spark.createDataFrame([(1, "A")], "asset_id long, ticker string")
    found = restated_closes(prices_df(spark, {1: [0.0, 4.0, 2.0]}), corporate_actions(landed, asset)).orderBy("date").collect()
    assert [(row.factor, row.adjusted_close) for row in found] == [(0.5, 0.0), (0.5, 2.0), (1.0, 2.0)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_the_job_writes_what_the_sql_states(spark, request, scratch, folder):
    path = request.getfixturevalue(folder)
    landed = read_table(spark, path, "vendor_bars", VENDOR_BARS)
    got = jobs.restate_price_history(spark, landed, read_table(spark, path, "asset"), f"{path}/price_history.parquet", f"{scratch}/restated")
    assert multiset(got.collect()) == multiset(duck(path).execute(sql.RESTATED_CLOSES).fetchall())
    assert spark.read.parquet(f"{scratch}/restated").count() == got.count()
