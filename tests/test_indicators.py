import datetime as dt
from fractions import Fraction

import pytest
from hypothesis import given, settings, strategies as st

from screenlake.operators import indicators as I, signals as S
from tests.helpers import money, prices_df, weekdays

# A ticker's invented closes and the expected series (RSI to four decimals).
GOLDEN_CLOSES = [10.00, 11.00, 10.50, 11.50, 12.00, 11.00, 12.50, 13.00, 12.00, 12.50, 14.00, 13.50]
GOLDEN = [
    (None, None, None), (None, None, None), (None, None, None), (None, None, None),
    (11.0, None, None), (11.2, None, None), (11.5, None, 72.7273), (12.0, None, 75.0),
    (12.1, None, 58.3333), (12.2, 11.6, 66.6667), (12.8, 12.0, 69.2308), (13.0, 12.25, 61.5385),
]


def _approx(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) < 5e-5)


def test_golden_series(spark):
    df = prices_df(spark, {1: GOLDEN_CLOSES})
    rows = I.indicator_series(df).orderBy("date").collect()
    assert [r.date for r in rows] == weekdays(dt.date(2024, 1, 2), 12)
    for r, (s5, s10, rsi) in zip(rows, GOLDEN):
        assert _approx(r.sma_5, s5) and _approx(r.sma_10, s10) and _approx(r.rsi, rsi)


def test_row_lookback_reproduces_last_row_and_calendar_mode_drops_sma_10(spark):
    df = prices_df(spark, {1: GOLDEN_CLOSES})
    full_last = I.indicator_series(df).orderBy("date").collect()[-1]
    snap = I.latest_indicators(df).collect()[0]
    assert (snap.date, snap.sma_5, snap.sma_10, snap.rsi) == (full_last.date, full_last.sma_5,
                                                             full_last.sma_10, full_last.rsi)
    cal = I.latest_indicators(df, lookback="calendar").collect()[0]
    assert cal.sma_10 is None and cal.sma_5 == snap.sma_5 and cal.rsi == snap.rsi


BOUNDARY = {
    "UP": list(range(11, 21)), "DOWN": list(range(20, 10, -1)), "FLAT": [20] * 10,
    "R70": [20] * 8 + [27, 24], "R30": [20] * 8 + [23, 16], "R40": [20] * 8 + [24, 18],
    "TIE": [20] * 8 + [33, 30], "SHORT": list(range(11, 17)),
}
EXPECTED_SNAPSHOT = {
    "UP": (18.0, 15.5, 100.0, "overbought", "bullish"), "DOWN": (13.0, 15.5, 0.0, "oversold", "bearish"),
    "FLAT": (20.0, 20.0, None, None, None), "R70": (22.2, 21.1, 70.0, None, "bullish"),
    "R30": (19.8, 19.9, 30.0, "undervalued", "bearish"), "R40": (20.4, 20.2, 40.0, None, "bullish"),
    "TIE": (24.6, 22.3, 81.25, "overbought", "bullish"), "SHORT": (14.0, None, None, None, None),
}


def boundary_prices(spark):
    from screenlake.schemas import PRICE_TABLE
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("asset_id", T.StringType())] + [f for f in PRICE_TABLE.fields
                                                                         if f.name != "asset_id"])
    rows = []
    for name, closes in BOUNDARY.items():
        for d, c in zip(weekdays(dt.date(2024, 1, 2), len(closes)), closes):
            rows.append((name, d, money(c), money(c), money(c), money(c), 1))
    return spark.createDataFrame(rows, schema)


def test_snapshot_boundaries_are_exact(spark):
    snap = S.label_snapshot(I.latest_indicators(boundary_prices(spark))).collect()
    got = {r.asset_id: (r.sma_5, r.sma_10, r.rsi, r.rsi_band, r.trend) for r in snap}
    assert got == EXPECTED_SNAPSHOT
    dates = {r.asset_id: r.date for r in snap}
    assert dates["SHORT"] == dt.date(2024, 1, 9) and dates["UP"] == dt.date(2024, 1, 15)


def test_duplicate_stored_bar_uses_smallest_values(spark):
    from screenlake.schemas import PRICE_TABLE
    rows = [(d, money(10 + i), money(1), money(1), money(1), 1, 7) for i, d in enumerate(weekdays(dt.date(2024, 1, 2), 6))]
    rows.append((rows[-1][0], money(5), money(1), money(1), money(1), 1, 7))
    rows.append((rows[-1][0], money(5), money(1), money(1), money(1), 1, 7))
    df = spark.createDataFrame(rows, PRICE_TABLE)
    series = I.indicator_series(df).orderBy("date").collect()
    assert len(series) == 6 and series[-1].close_price == money(5)


def brute_force(closes, rsi_n=7, short=5, long=10):
    cents = [round(c * 100) for c in closes]
    out = []
    for i in range(len(cents)):
        def sma(n):
            return float(Fraction(sum(cents[i - n + 1:i + 1]), 100 * n)) if i + 1 >= n else None
        rsi = None
        if i + 1 >= rsi_n:
            deltas = [0 if j == 0 else cents[j] - cents[j - 1] for j in range(i - rsi_n + 1, i + 1)]
            g = sum(d for d in deltas if d > 0)
            l = sum(-d for d in deltas if d < 0)
            rsi = float(Fraction(100 * g, g + l)) if g + l > 0 else None
        out.append((sma(short), sma(long), rsi))
    return out


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(st.integers(min_value=1, max_value=20000), min_size=1, max_size=25),
                min_size=1, max_size=4))
def test_matches_brute_force_and_is_bounded(spark, series):
    closes = {i: [c / 100 for c in s] for i, s in enumerate(series)}
    df = prices_df(spark, closes).repartition(3)
    got = {}
    for r in I.indicator_series(df).collect():
        got.setdefault(r.asset_id, []).append((r.date, r.sma_5, r.sma_10, r.rsi))
    for aid, s in closes.items():
        rows = sorted(got[aid])
        assert [(a, b, c) for _, a, b, c in rows] == brute_force(s)
        assert all(r[3] is None or 0.0 <= r[3] <= 100.0 for r in rows)
    snap = {r.asset_id: (r.sma_5, r.sma_10, r.rsi) for r in I.latest_indicators(df).collect()}
    assert snap == {aid: brute_force(s)[-1] for aid, s in closes.items()}


def test_monotone_series_give_rsi_limits(spark):
    df = prices_df(spark, {1: [float(x) for x in range(1, 20)], 2: [float(x) for x in range(20, 1, -1)], 3: [5.0] * 12})
    last = {r.asset_id: r.rsi for r in I.latest_indicators(df).collect()}
    assert last == {1: 100.0, 2: 0.0, 3: None}


def test_price_delta_and_avg_gain_loss(spark):
    df = prices_df(spark, {1: GOLDEN_CLOSES})
    deltas = [r.delta for r in I.price_delta(df).orderBy("date").collect()]
    assert deltas[0] is None and deltas[1] == money(1) and deltas[2] == money(-0.5)
    gl = I.avg_gain_loss(df).orderBy("date").collect()
    assert gl[5].avg_gain is None
    assert gl[6].avg_gain == pytest.approx(4.0 / 7) and gl[6].avg_loss == pytest.approx(1.5 / 7)


def test_round_indicators_half_away_from_zero(spark):
    df = spark.createDataFrame([(12.125, 12.0, 70.004), (None, 1.005, 72.725)], "sma_5 double, sma_10 double, rsi double")
    rows = I.round_indicators(df).collect()
    assert [tuple(r) for r in rows] == [(money(12.13), money(12.00), money(70.00)), (None, money(1.01), money(72.73))]


def test_indicator_series_is_one_shuffle(spark, sf001):
    from screenlake.plans import reports
    plan = reports.indicator_series(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
