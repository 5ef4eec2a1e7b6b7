"""Running positions against a plain loop, on invented trades and on the given tables."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from screenlake.operators.positions import trade_positions
from screenlake.schemas import TRADE_TABLE
from screenlake.sources.tables import read_table
from tests.helpers import money


def plain_loop(trades):
    """The same by one loop over each series."""
    series = defaultdict(list)
    for t in trades:
        series[t["account_id"], t["asset_id"]].append(t)
    found = []
    for (account, asset), own in series.items():
        position, cost = 0, None
        for number, t in enumerate(sorted(own, key=lambda t: (t["date"], t["time"], -t["quantity"], t["price"])), 1):
            q, price, after = t["quantity"], float(t["price"]), position + t["quantity"]
            if after == 0:
                cost = None
            elif position * after <= 0:
                cost = price
            elif abs(after) > abs(position):
                cost = (cost * abs(position) + price * abs(q)) / abs(after)
            position = after
            found.append((account, asset, number, t["date"], t["time"], q, t["price"], position, cost))
    return found


def assert_same(got, want):
    got, want = sorted(map(tuple, got)), sorted(want, key=lambda r: r[:3])
    assert [r[:8] for r in got] == [r[:8] for r in want]
    assert [r[8] is None for r in got] == [r[8] is None for r in want]
    assert [r[8] or 0.0 for r in got] == pytest.approx([r[8] or 0.0 for r in want], rel=1e-9)


def invented(rng, count, series):
    day = dt.date(2025, 1, 1)
    return [(day + dt.timedelta(days=rng.randint(0, 40)), f"{rng.randint(9, 17):02d}:00:00", rng.choice([-9, -3, -1, 0, 1, 2, 3, 8]),
             money(rng.randint(1, 9999) / 100), money(1), None, asset, account)
            for account, asset in rng.choices(series, k=count)]


@pytest.fixture()
def small_ranges(spark):
    """Keep Spark from joining the small ranges of a test into one."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_one_busy_series_is_folded_in_parts(spark, small_ranges):
    rng = random.Random(11)
    rows = invented(rng, 1500, [(1, 1)]) + invented(rng, 300, [(a, b) for a in range(3) for b in range(4)])
    trades = spark.createDataFrame(rows + rows[:50], TRADE_TABLE).repartition(6)
    found = trade_positions(trades)
    assert found.select(F.spark_partition_id()).distinct().count() > 1
    assert_same(found.collect(), plain_loop([r.asDict() for r in trades.collect()]))


def test_a_series_that_only_grows_keeps_its_average(spark, small_ranges):
    day = dt.date(2025, 1, 1)
    rows = [(day + dt.timedelta(days=k), "09:00:00", 7, money(3.33), money(1), None, 5, 5) for k in range(2000)]
    found = trade_positions(spark.createDataFrame(rows, TRADE_TABLE).repartition(4)).collect()
    assert len(found) == 2000 and all(abs(r.average_cost - 3.33) < 1e-9 for r in found)


def test_no_trades_give_no_positions(spark):
    assert trade_positions(spark.createDataFrame([], TRADE_TABLE)).collect() == []


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_given_trades_match_a_plain_loop(spark, request, folder):
    trades = read_table(spark, request.getfixturevalue(folder), "booked_trades")
    assert_same(trade_positions(trades).collect(), plain_loop([r.asDict() for r in trades.collect()]))
