import datetime as dt

from pyspark.sql import types as T

from screenlake.operators import indicators as I, signals as S
from tests.test_indicators import BOUNDARY, boundary_prices

WATCHLIST = T.StructType([T.StructField("watchlist_id", T.LongType()),
                          T.StructField("tickers", T.ArrayType(T.StringType()))])


def _watched(spark, tickers_by_list):
    snapshot = I.latest_indicators(boundary_prices(spark)).withColumnRenamed("asset_id", "ticker")
    # Each boundary series is its own asset; its ticker is its name.
    asset = spark.createDataFrame([(i, name) for i, name in enumerate(BOUNDARY)], "asset_id long, ticker string")
    snapshot = snapshot.join(asset, "ticker").drop("ticker")
    watchlist = spark.createDataFrame(list(tickers_by_list.items()), WATCHLIST)
    positions = S.watchlist_positions(watchlist)
    return S.watched_snapshot(positions, asset, snapshot), watchlist


def test_digest_follows_watchlist_order(spark):
    watched, watchlist = _watched(spark, {1: list(BOUNDARY), 2: ["FLAT"], 3: [], 4: ["TIE", None, "UP", "TIE", "NOPE"]})
    rows = {r.watchlist_id: r for r in S.daily_digest(watched, watchlist, dt.date(2024, 1, 15)).collect()}
    first = rows[1]
    assert first.subject == "Assets to watch for January 15, 2024"
    assert first.oversold == "- DOWN: RSI 0.0"
    assert first.overbought == "- UP: RSI 100.0\n- TIE: RSI 81.2"
    assert first.bullish == "UP, R70, R40, TIE"
    assert first.bearish == "DOWN, R30"
    for wid in (2, 3):
        assert (rows[wid].oversold, rows[wid].overbought, rows[wid].bullish, rows[wid].bearish) == ("None",) * 4
    assert rows[4].overbought == "- TIE: RSI 81.2\n- UP: RSI 100.0"


def test_signal_lists_have_five_rows_per_watchlist(spark):
    watched, watchlist = _watched(spark, {1: list(BOUNDARY), 3: []})
    lists = {(r.watchlist_id, r.signal): r.entries for r in S.signal_lists(watched, watchlist).collect()}
    assert len(lists) == 10
    assert [(e.ticker, e.rsi) for e in lists[(1, "overbought")]] == [("UP", 100.0), ("TIE", 81.25)]
    assert [(e.ticker, e.rsi) for e in lists[(1, "undervalued")]] == [("R30", 30.0)]
    assert [e.ticker for e in lists[(1, "bullish")]] == ["UP", "R70", "R40", "TIE"]
    assert all(e.rsi is None for e in lists[(1, "bullish")])
    assert all(len(lists[(3, s)]) == 0 for s in S.SIGNALS)


def test_screens_and_history(spark):
    series = I.indicator_series(boundary_prices(spark))
    hist = S.signal_history(series).collect()
    assert all(h.signal in S.SIGNALS for h in hist)
    per_bar = {}
    for h in hist:
        per_bar.setdefault((h.asset_id, h.date), []).append(h.signal)
    assert all(len([s for s in v if s in S.RSI_SIGNALS]) <= 1 and len(v) <= 2 for v in per_bar.values())
    counts = {r.date: r for r in S.signal_counts_by_date(series).collect()}
    last = counts[dt.date(2024, 1, 15)]
    assert (last.n_assets, last.overbought, last.oversold, last.undervalued, last.bullish, last.bearish) == (7, 2, 1, 1, 4, 2)


def test_rsi_quartiles_are_data_values_near_their_rank(spark):
    import math
    vals = [float(v) for v in range(1, 101)]
    df = spark.createDataFrame([(dt.date(2024, 1, 2), v) for v in vals], "date date, rsi double")
    row = S.rsi_distribution_by_date(df).collect()[0]
    assert row.n_assets == 100
    for q, got in ((0.25, row.rsi_p25), (0.5, row.rsi_p50), (0.75, row.rsi_p75)):
        assert got in vals and abs(vals.index(got) + 1 - math.ceil(q * 100)) <= 1


def test_one_decimal_rounds_exact_value_half_to_even(spark):
    from screenlake.functions import one_decimal
    df = spark.createDataFrame([(81.25,), (70.35,), (0.0,), (100.0,), (29.95,)], "x double")
    assert [r[0] for r in df.select(one_decimal("x")).collect()] == [f"{v:.1f}" for v in (81.25, 70.35, 0.0, 100.0, 29.95)]
