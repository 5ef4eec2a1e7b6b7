import datetime as dt

import pytest

from screenlake.operators import bars as B
from screenlake.schemas import VENDOR_BARS
from tests.helpers import money

LANDED = dt.datetime(2024, 3, 8, 5, 0)


def vendor(spark, rows):
    full = [(ts, o, h, l, c, v, 0.0, 0.0, t, LANDED if la is None else la) for ts, o, h, l, c, v, t, la in rows]
    return spark.createDataFrame(full, VENDOR_BARS)


def test_raw_history_cleaning(spark):
    raw = vendor(spark, [
        ("2024-03-05 00:00:00+01:00", 10.1, 10.9, 10.0, 10.505, 1200.0, "AAA.DE", None),
        ("2024-03-04 00:00:00+01:00", 9.9, 10.2, 9.8, 10.004, 1000.0, "AAA.DE", None),
        ("2024-03-06 00:00:00+01:00", 10.5, 10.6, 10.1, None, 900.0, "AAA.DE", None),
        ("2024-03-07 00:00:00+01:00", 10.5, 10.6, 10.1, 100000000.0, 900.0, "AAA.DE", None),
        ("2024-03-08 00:00:00+01:00", 10.5, 10.6, 10.1, float("nan"), 900.0, "AAA.DE", None),
        ("2024-03-08 00:00:00+01:00", 10.5, 10.6, 10.1, 10.2, 900.5, "AAA.DE", None),
        ("not a date", 10.5, 10.6, 10.1, 10.2, 900.0, "AAA.DE", None),
    ])
    checked = B.conform_types(raw).collect()
    reasons = [r.reason for r in checked]
    assert reasons == [None, None, "incomplete", "price_out_of_range", "incomplete", "volume_invalid", "incomplete"]
    assert (checked[0].date, checked[0].close_price, checked[1].close_price, checked[1].volume) == (
        dt.date(2024, 3, 5), money(10.51), money(10.00), 1000)
    assert all(r.close_price is None and r.volume is None for r in checked[2:])
    normal = B.normalize_bars(raw).collect()
    assert normal[4].close_price is None and normal[0].date == dt.date(2024, 3, 5)
    assert B.drop_incomplete_rows(B.normalize_bars(raw)).count() == 4


def test_rejects_and_resolution(spark):
    asset = spark.createDataFrame([(1, "AAA.DE", "XS1"), (2, "BBB", "XS2"), (3, "BBB", None)],
                                  "asset_id long, ticker string, isin string")
    raw = vendor(spark, [
        ("2024-03-05 00:00:00+01:00", 1.0, 1.0, 1.0, 1.0, 1.0, "AAA.DE", None),
        ("2024-03-05 00:00:00+01:00", 1.0, 1.0, 1.0, 1.0, 1.0, "aaa.de", None),
        ("2024-03-05 00:00:00+01:00", 1.0, 1.0, 1.0, 1.0, 1.0, "BBB", None),
        ("2024-03-05 00:00:00+01:00", None, 1.0, 1.0, 1.0, 1.0, "ZZZ", None),
    ])
    resolved = B.check_and_resolve_bars(raw, asset)
    assert sorted((r.ticker, r.reason) for r in B.bar_rejects(resolved).collect()) == [
        ("ZZZ", "incomplete"), ("aaa.de", "unknown_ticker")]
    assert sorted(r.asset_id for r in B.accepted_bars(resolved).collect()) == [1, 2, 3]


@pytest.mark.parametrize("period,expected", [
    ("1d", {dt.date(2025, 6, 30)}), ("5d", {dt.date(2025, 6, d) for d in (24, 25, 26, 27, 30)}),
    ("3mo", None), ("ytd", None), ("max", None),
])
def test_period_filter(spark, period, expected):
    days = [dt.date(2024, 12, 30) + dt.timedelta(days=i) for i in range(0, 190)]
    rows = [(d, 1.0, 1.0, 1.0, 1.0, 1.0, "T") for d in days if d.weekday() < 5]
    bars = spark.createDataFrame(rows, "date date, close_price double, open_price double, high_price double, "
                                       "low_price double, volume double, ticker string")
    got = {r.date for r in B.period_filter(bars, period, dt.date(2025, 6, 30)).collect()}
    assert max(got) == dt.date(2025, 6, 30)
    if expected is not None:
        assert got == expected
    elif period == "3mo":
        assert min(got) == dt.date(2025, 3, 31)
    elif period == "ytd":
        assert min(got) == dt.date(2025, 1, 1)
    else:
        assert len(got) == len([r for r in rows if r[0] <= dt.date(2025, 6, 30)])


def test_unknown_period_token_is_an_error(spark):
    bars = spark.createDataFrame([(dt.date(2025, 1, 1), "T")], "date date, ticker string")
    with pytest.raises(ValueError):
        B.period_filter(bars, "2w", dt.date(2025, 6, 30))


def test_first_landed_bar_wins(spark):
    rows = [("T", dt.datetime(2024, 3, 9), dt.date(2024, 3, 5), money(10.60), money(1), money(1), money(1), 5, 1),
            ("T", dt.datetime(2024, 3, 8), dt.date(2024, 3, 5), money(10.70), money(1), money(1), money(1), 5, 1),
            ("T", dt.datetime(2024, 3, 8), dt.date(2024, 3, 5), money(10.51), money(1), money(1), money(1), 5, 1)]
    df = spark.createDataFrame(rows, "ticker string, landed_at timestamp_ntz, date date, close_price decimal(10,2), "
                                     "open_price decimal(10,2), high_price decimal(10,2), low_price decimal(10,2), "
                                     "volume bigint, asset_id bigint")
    (w,) = B.first_landed_bars(df).collect()
    assert w.close_price == money(10.51)
