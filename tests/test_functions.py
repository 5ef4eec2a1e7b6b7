import decimal

from hypothesis import given, settings, strategies as st

from screenlake.functions import storage_decimal


def python_rounding(x: float, precision: int):
    """Round the shortest decimal text of ``x`` half away from zero to two decimals; None if it does not fit."""
    d = decimal.Decimal(repr(x)).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    return d if abs(d) < decimal.Decimal(10) ** (precision - 2) else None


prices = st.one_of(
    st.integers(min_value=0, max_value=10 ** 9).map(lambda n: n / 1000),
    st.integers(min_value=-10 ** 8, max_value=10 ** 8).map(lambda n: n / 10000),
    st.floats(min_value=-2e8, max_value=2e8, allow_nan=False, allow_infinity=False),
    st.floats(min_value=0, max_value=1000, allow_nan=False, width=32).map(float),
)


@settings(max_examples=10, deadline=None)
@given(st.lists(prices, min_size=50, max_size=400))
def test_storage_rounding_uses_the_shortest_text(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(storage_decimal("x", 10)).collect()]
    assert got == [python_rounding(v, 10) for v in values]


def test_storage_rounding_ties_and_limits(spark):
    values = [10.505, 1.005, 2.675, -10.505, 0.125, 99999999.994, 99999999.995, 43.6267, -0.0, 1e-7]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(storage_decimal("x", 10)).collect()]
    assert got == [python_rounding(v, 10) for v in values]
    assert got[:3] == [decimal.Decimal("10.51"), decimal.Decimal("1.01"), decimal.Decimal("2.68")]
    assert got[6] is None


def python_day_first(text):
    import datetime as dt
    import re
    if text is None or not re.fullmatch(r"\d{1,2}-\d{1,2}-\d{4}", text):
        return None
    d, m, y = (int(p) for p in text.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def python_time(text):
    import re
    if text is None:
        return None
    m = re.fullmatch(r"(\d{1,2}):(\d{2})(?::(\d{2}))?", text)
    if not m:
        return None
    h, mi, s = int(m.group(1)), int(m.group(2)), int(m.group(3) or 0)
    return f"{h:02d}:{mi:02d}:{s:02d}" if h < 24 and mi < 60 and s < 60 else None


texts = st.text(alphabet="0123456789:- ", max_size=11)
dates = st.builds(lambda d, m, y, pad: (f"{d:02d}-{m:02d}-{y}" if pad else f"{d}-{m}-{y}"),
                  st.integers(0, 40), st.integers(0, 14), st.integers(0, 9999).map(lambda y: f"{y:04d}"), st.booleans())
times = st.builds(lambda h, m, s: f"{h}:{m:02d}" + ("" if s is None else f":{s:02d}"),
                  st.integers(0, 30), st.integers(0, 70), st.one_of(st.none(), st.integers(0, 70)))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.one_of(texts, dates), st.one_of(texts, times)), min_size=20, max_size=200))
def test_day_first_dates_and_times_match_plain_python(spark, pairs):
    from screenlake.functions import canonical_time, day_first_date
    df = spark.createDataFrame(pairs, "d string, t string")
    got = [tuple(r) for r in df.select(day_first_date("d"), canonical_time("t")).collect()]
    assert got == [(python_day_first(d), python_time(t)) for d, t in pairs]
