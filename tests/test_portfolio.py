"""Signal reviews, month values and name matches on a few invented rows with known answers."""

import datetime as dt

from pyspark.sql import functions as F

from screenlake.operators.as_of import as_of
from screenlake.operators.matching import asset_match_suggestions
from screenlake.operators.portfolio import month_values, trade_signal_review
from screenlake.schemas import PRICE_TABLE, TRADE_TABLE
from tests.helpers import money
from tests.test_plans import plan_of

JAN, FEB, APR = dt.date(2025, 1, 15), dt.date(2025, 2, 20), dt.date(2025, 4, 10)


def bar(date, close, asset):
    return date, money(close), money(close), money(close), money(close), 1, asset


def trade(date, quantity, asset=1, account=7):
    return date, "09:00:00", quantity, money(2), money(2), None, asset, account


def test_a_position_is_valued_in_months_without_trades(spark):
    prices = spark.createDataFrame([bar(JAN, 5, 1), bar(FEB, 6, 2), bar(APR, 7, 1), bar(APR, 8, 1), bar(APR, 9, None)], PRICE_TABLE)
    # Sold off after January's last price, bought back after the last price of all; asset 3 never has a price.
    trades = [trade(JAN, 10), trade(JAN + dt.timedelta(days=3), -10), trade(APR, 4), trade(APR + dt.timedelta(days=1), 99), trade(FEB, -2, asset=3)]
    asset = spark.createDataFrame([(1, "EUR"), (2, "USD")], "asset_id bigint, currency string")
    got = month_values(spark.createDataFrame(trades, TRADE_TABLE), prices, asset)
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        (7, JAN, "EUR", 1, 0, money(50)), (7, APR, "EUR", 1, 0, money(28)),
        (7, FEB, None, 1, 1, money(0)), (7, APR, None, 1, 1, money(0))], key=str)
    none = spark.createDataFrame([], PRICE_TABLE)
    assert month_values(spark.createDataFrame(trades, TRADE_TABLE), none, asset).collect() == []


def test_trades_see_only_the_signal_of_an_earlier_day(spark):
    series = spark.createDataFrame([(1, JAN, 20.0), (1, FEB, None), (2, JAN, 75.0)], "asset_id bigint, date date, rsi double")
    day = dt.timedelta(days=1)
    trades = [trade(JAN, 5), trade(JAN + day, 5), trade(JAN + day, 5), trade(FEB, -5), trade(APR, 5), trade(FEB, -1, asset=2), trade(FEB, 0, asset=2), trade(FEB, 1, asset=3)]
    got = trade_signal_review(spark.createDataFrame(trades, TRADE_TABLE), series)
    assert sorted((tuple(r)[1:3] + (r.quantity, r.signal_date, r.rsi, r.advice, r.followed) for r in got.collect()), key=str) == sorted([
        (1, JAN, 5, None, None, "none", None), (1, JAN + day, 5, JAN, 20.0, "buy", True), (1, JAN + day, 5, JAN, 20.0, "buy", True),
        (1, FEB, -5, JAN, 20.0, "buy", False), (1, APR, 5, FEB, None, "none", None), (2, FEB, -1, JAN, 75.0, "sell", True),
        (2, FEB, 0, JAN, 75.0, "sell", None), (3, FEB, 1, None, None, "none", None)], key=str)


def test_an_as_of_lookup_needs_no_range_join(spark):
    history = spark.range(20).selectExpr("id AS key", "date '2025-01-01' AS date", "id AS value")
    found = as_of(history.withColumn("date", F.date_add("date", 3)), history, "key", ["value"])
    assert all(r.value == r.key and r.known_date == dt.date(2025, 1, 1) for r in found.collect())
    assert "NestedLoop" not in plan_of(found) and "Cartesian" not in plan_of(found)


def test_names_match_by_their_words_and_ties_are_all_listed(spark):
    asset = spark.createDataFrame(
        [(1, "ACME Holding N.V.", "QX1"), (2, "n v acme, holding", None), (3, "Acme Bonds", None), (4, "--", None), (5, "Fund fund", None)],
        "asset_id bigint, name string, isin string")
    exports = spark.createDataFrame(
        [("QZ1", "Holding ACME (N.V.)"), ("QZ1", "Acme"), ("QZ1", None), ("QZ2", "bonds"), ("QZ3", "Éclair fund"), ("QZ4", "nothing alike"), ("QX1", "Acme Bonds"),
         (None, "Acme"), ("QZ5", "!!")], "isin string, product string")
    found = asset_match_suggestions(exports, asset)
    assert sorted(map(tuple, found.collect())) == [("QZ1", 1, 1.0, 3), ("QZ1", 2, 1.0, 3), ("QZ2", 3, 0.5, 1), ("QZ3", 5, 0.5, 1)]
    assert "NestedLoop" not in plan_of(found) and "Cartesian" not in plan_of(found)
