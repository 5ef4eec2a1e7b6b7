import datetime as dt
from collections import deque
from decimal import Decimal

import pytest

from screenlake.operators.gains import realised_gains
from screenlake.plans import reports
from screenlake.sources.tables import read_table

SCHEMA = ("account_id bigint, asset_id bigint, date date, time string, quantity int, price decimal(10,2), value decimal(12,2), "
          "fee decimal(6,2)")


def plain_loop(trades):
    found, series = {}, {}
    for t in trades:
        series.setdefault((t["account_id"], t["asset_id"]), []).append(t)
    for key, own in series.items():
        own.sort(key=lambda t: (t["date"], t["time"], -t["quantity"], t["price"], t["value"], t["fee"] or 0))
        open_lots = deque()
        for no, t in enumerate(own, 1):
            fee, left = t["fee"] or 0, -t["quantity"]
            if t["quantity"] > 0:
                open_lots.append([no, t["quantity"], float(fee - t["value"]) / t["quantity"]])
            while left > 0:
                lot = open_lots[0] if open_lots else [0, left, None]
                units = min(left, lot[1])
                proceeds = float(t["value"] - fee) / -t["quantity"] * units
                found[*key, no, lot[0]] = (units, proceeds, None if lot[2] is None else proceeds - lot[2] * units)
                left, lot[1] = left - units, lot[1] - units
                if open_lots and not lot[1]:
                    open_lots.popleft()
    return found


def check(got, trades):
    rows = {(r.account_id, r.asset_id, r.sale_no, r.purchase_no): (r.units, r.proceeds, r.gain) for r in got}
    want = plain_loop(trades)
    assert len(rows) == len(got) and rows.keys() == want.keys()
    for key, values in want.items():
        assert rows[key] == pytest.approx(values, abs=1e-6)


def test_sales_use_up_the_oldest_purchases(spark):
    quantities = [-3, 10, 5, -4, -8, -9, 0, 7, -7, 6, 6, -20, 2]
    trades = [(1, 1, dt.date(2025, 1, 1 + k), "09:00:00", q, Decimal(10 + k), Decimal(-q * (10 + k)), None if k % 3 else Decimal("0.50"))
              for k, q in enumerate(quantities)]
    rows = spark.createDataFrame(trades + [(2, 1, *t[2:]) for t in trades[1:3] * 2], SCHEMA)
    got = realised_gains(rows).collect()
    check(got, rows.collect())
    short = next(r for r in got if r.sale_no == 1)
    assert (short.units, short.purchase_no, short.purchase_date, short.cost, short.gain) == (3, 0, None, None, None)


def test_stored_trades_equal_a_plain_loop(spark, sf001):
    check(reports.realised_gains(spark, sf001).collect(), read_table(spark, sf001, "booked_trades").collect())
