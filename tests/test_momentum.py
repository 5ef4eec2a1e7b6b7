from screenlake.operators.momentum import HORIZONS, WEIGHTS, momentum_scores
from tests.helpers import prices_df


def brute_force(closes):
    cents = [round(c * 100) for c in closes]
    last = len(cents) - 1
    rets = [cents[last] / cents[last - h] - 1.0 if last - h >= 0 else None for h in HORIZONS]
    score = None if any(r is None for r in rets) else sum(r * w for r, w in zip(rets, WEIGHTS))
    return rets, score


def test_momentum_matches_brute_force(spark):
    series = {
        1: [10.0 + 0.05 * i for i in range(200)],
        2: [30.0 - 0.04 * i for i in range(150)],
        3: [12.34] * 140,
        4: [5.0 + (i % 7) * 0.11 for i in range(60)],
    }
    got = {r.asset_id: r for r in momentum_scores(prices_df(spark, series).repartition(3)).collect()}
    assert set(got) == set(series)
    for aid, closes in series.items():
        rets, score = brute_force(closes)
        row = got[aid]
        for h, want in zip(HORIZONS, rets):
            have = row[f"return_{h}"]
            assert (have is None and want is None) or abs(have - want) < 1e-12
        assert (row.momentum_score is None and score is None) or abs(row.momentum_score - score) < 1e-12
    assert got[3].momentum_score == 0.0 and got[1].momentum_score > 0 > got[2].momentum_score
    assert got[4].momentum_score is None


def test_indicators_do_not_depend_on_input_partitioning(spark, sf001):
    from screenlake.operators.indicators import indicator_series
    from screenlake.sources.tables import read_table
    prices = read_table(spark, sf001, "price_history")
    base = sorted(tuple(r) for r in indicator_series(prices).collect())
    shuffled = sorted(tuple(r) for r in indicator_series(prices.repartition(7).sortWithinPartitions("close_price")).collect())
    assert base == shuffled
