"""Small builders for test inputs."""

import datetime as dt
import decimal
from collections import Counter

from screenlake.schemas import PRICE_TABLE


def weekdays(start: dt.date, n: int) -> list[dt.date]:
    out, d = [], start
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


def money(x) -> decimal.Decimal:
    return decimal.Decimal(str(x)).quantize(decimal.Decimal("0.01"))


def price_rows(asset_id, closes, start=dt.date(2024, 1, 2)):
    return [(d, money(c), money(c), money(c), money(c), 1000, asset_id)
            for d, c in zip(weekdays(start, len(closes)), closes)]


def prices_df(spark, series: dict):
    rows = [r for aid, closes in series.items() for r in price_rows(aid, closes)]
    return spark.createDataFrame(rows, PRICE_TABLE)


def multiset(rows, ndigits=9):
    def norm(v):
        if isinstance(v, float):
            return "NaN" if v != v else round(v, ndigits)
        if isinstance(v, decimal.Decimal):
            return float(v)
        if isinstance(v, (list, tuple)):
            return tuple(norm(x) for x in v)
        if hasattr(v, "asDict"):
            return tuple(norm(x) for x in v)
        return v
    return Counter(tuple(norm(x) for x in r) for r in rows)
