"""Gaps and trade counts on a few invented rows with known answers."""

import datetime as dt

from screenlake.operators.audits import price_gaps, reconcile_trades
from tests.helpers import money

DAYS = [dt.date(2025, 3, 3) + dt.timedelta(days=k) for k in range(5)]


def test_gaps_follow_the_trading_days_of_each_exchange(spark):
    asset = spark.createDataFrame([(1, "A.X"), (2, "B.X"), (3, "C"), (4, "D.x")], "asset_id long, ticker string")
    held = [(1, d) for d in DAYS] + [(2, DAYS[1]), (2, DAYS[3]), (2, DAYS[3]), (3, DAYS[0]), (3, DAYS[4]), (4, DAYS[2]), (9, DAYS[0]), (None, DAYS[0])]
    got = price_gaps(spark.createDataFrame(held, "asset_id long, date date"), asset).collect()
    # Asset 2 starts on day 1 and misses days 2 and 4; no other asset shares the exchange of asset 3 or 4.
    assert sorted(map(tuple, got)) == [(2, DAYS[2], DAYS[2], 1, False), (2, DAYS[4], DAYS[4], 1, True)]


def test_trades_are_counted_on_both_sides(spark):
    def trade(day, quantity, fee=1, account=1):
        return account, DAYS[day], "09:00:00", quantity, money(2), money(4), None if fee is None else money(fee)

    schema = "account_id long, date date, time string, quantity int, price decimal(10,2), value decimal(12,2), fee decimal(6,2)"
    exported = [(*trade(1, 5), None), (*trade(1, 5), None), (*trade(2, 6), "unknown_isin"), (*trade(2, 7), "missing_fee"), (*trade(4, 8), None),
                (*trade(1, 1, account=2), None)]
    booked = [trade(0, 9), trade(1, 5), trade(2, 6), trade(3, 3, None), trade(3, 3, None), trade(1, 1, account=3)]
    got = reconcile_trades(spark.createDataFrame(exported, f"{schema}, reason string"), spark.createDataFrame(booked, schema)).collect()
    assert sorted((r.account_id, r.date, r.quantity, r.fee, r.n_exported, r.n_booked) for r in got) == [
        (1, DAYS[1], 5, money(1), 2, 1), (1, DAYS[3], 3, None, 0, 2)]
