"""Physical-plan properties: everything stays in the JVM, windows are partitioned, scans are pruned."""

import inspect

import pytest

from screenlake.operators.loads import new_prices
from screenlake.operators.bars import first_landed_bars, accepted_bars, check_and_resolve_bars
from screenlake.plans import reports
from screenlake.schemas import VENDOR_BARS
from screenlake.sources.tables import read_table

REPORTS = sorted(n for n, f in inspect.getmembers(reports, inspect.isfunction)
                 if f.__module__ == reports.__name__ and not n.startswith("_"))


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_and_no_single_partition_exchange(spark, sf001, name):
    fn = getattr(reports, name)
    df = fn(spark, sf001, as_of="2025-06-30") if "as_of" in inspect.signature(fn).parameters else fn(spark, sf001)
    plan = plan_of(df)
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan
    assert "SinglePartition" not in plan


def test_stored_side_of_price_load_is_bounded_at_the_scan(spark, sf001):
    landed = read_table(spark, sf001, "vendor_bars", VENDOR_BARS)
    winners = first_landed_bars(accepted_bars(check_and_resolve_bars(landed, read_table(spark, sf001, "asset"))))
    stored = read_table(spark, sf001, "price_history")
    plan = plan_of(new_prices(winners, stored, ("2025-06-01", "2025-06-30")))
    assert "GreaterThanOrEqual(date,2025-06-01)" in plan and "<= 2025-06-30)" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_of(reports.stored_price_scan(spark, sf001))
    assert "struct<date:date,close_price:decimal(10,2),asset_id:bigint>" in plan
    series = plan_of(reports.indicator_series(spark, sf001))
    assert "open_price" in series  # ties between stored duplicates are broken on all values
    latest = plan_of(reports.latest_date_per_asset(spark, sf001))
    assert "close_price" not in latest


def test_snapshot_limits_rows_before_the_shuffle(spark, sf001):
    plan = plan_of(reports.latest_indicators(spark, sf001))
    assert plan.count("Exchange") == 1
    assert "WindowGroupLimit" in plan and "Partial" in plan
