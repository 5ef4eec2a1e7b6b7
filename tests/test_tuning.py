"""The outcome of each setting against a plain loop over the bars."""

from collections import defaultdict

import pytest

from screenlake.operators.bars import one_bar_per_day
from screenlake.operators.indicators import rsi
from screenlake.operators.tuning import tune_rsi_settings
from screenlake.sources.tables import read_table
from tests.helpers import prices_df


def plain_loop(prices, windows, buys, sells):
    bars = defaultdict(list)
    for r in one_bar_per_day(prices).orderBy("asset_id", "date").collect():
        bars[r.asset_id].append((r.date, float(r.open_price)))
    found = {}
    for n in windows:
        values = {(r.asset_id, r.date): r.rsi for r in rsi(prices, window=n).collect()}
        for low in buys:
            for high in sells:
                returns = []
                for asset, own in bars.items():
                    bought = None
                    for (date, _), (_, price) in zip(own, own[1:]):
                        value = values[asset, date]
                        if value is not None and bought is None and value < low and price > 0:
                            bought = price
                        elif value is not None and bought is not None and value > high:
                            returns.append(price / bought - 1)
                            bought = None
                found[n, low, high] = len(returns), sum(r > 0 for r in returns), sum(returns) / len(returns) if returns else None
    return found


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_outcomes_match_a_plain_loop(spark, request, folder):
    prices = read_table(spark, request.getfixturevalue(folder), "price_history")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in tune_rsi_settings(prices).collect()}
    want = plain_loop(prices, (5, 7, 14, 21), (20, 25, 30, 35), (65, 70, 75, 80))
    assert len(got) == 64 and got.keys() == want.keys() and sum(n for n, *_ in want.values()) > 0
    for setting, outcome in want.items():
        assert got[setting][:2] == outcome[:2] and got[setting][2] == pytest.approx(outcome[2])


def test_settings_without_trips_are_listed(spark):
    got = tune_rsi_settings(prices_df(spark, {1: [5.0] * 30}), windows=(7,), buy_below=(30,), sell_above=(70, 80)).collect()
    assert sorted(map(tuple, got)) == [(7, 30, 70, 0, 0, None), (7, 30, 80, 0, 0, None)]
