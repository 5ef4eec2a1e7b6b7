"""Running positions and average costs: an ordered fold over trades that also splits a single busy series.

Average cost depends on the trade before, which window functions can't state, and one account may trade one asset more
than all others together. So trades are sorted into ranges of about equal size, whoever they belong to, and each range is
folded apart. That takes the state its first series arrives with. The position is a sum. Once it is known, each trade
changes the average cost by a linear step, and the steps of a range join into one: cost = share * cost before + own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from screenlake.session import checkpointed

POSITION_COLUMNS = ["account_id", "asset_id", "trade_no", "date", "time", "quantity", "price", "position", "average_cost"]
_TRADES = "account_id bigint, asset_id bigint, date date, time string, quantity int, price decimal(10,2)"

#: A series' account and asset, and its trades, position and average cost so far.
State = tuple[tuple[int, int] | None, int, int, float]


def cost_step(position: int, quantity: int, price: float) -> tuple[float, float, float]:
    """What a trade does to the average cost, as (a, b, c): it becomes (a * cost + b) / c.

    Only trades that open, enlarge or turn the position change it. At position 0 it has no meaning and counts as 0.
    """
    after = position + quantity
    if not after:
        return 0.0, 0.0, 1.0
    if not position or (position > 0) != (after > 0):
        return 0.0, price, 1.0
    if abs(after) <= abs(position):
        return 1.0, 0.0, 1.0
    return float(abs(position)), price * abs(quantity), float(abs(after))


def trade_positions(trades: DataFrame) -> DataFrame:
    """Number each account's trades in each asset, with the position and its average cost after every one.

    Trades run by date, time, quantity (buys first) and price; equal ones count apart. Average cost leaves out fees and
    is NULL while the position is 0. Turning from long to short or back sets it to the trade's own price.
    """
    order = ["account_id", "asset_id", "date", "time", F.desc("quantity"), "price"]
    trades = trades.select("account_id", "asset_id", "date", "time", "quantity", "price")
    ranges = checkpointed(trades.repartitionByRange(*order).sortWithinPartitions(*order))
    arrivals = _arrivals(ranges)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, number, position, cost = arrivals.get(TaskContext.get().partitionId(), (None, 0, 0, 0.0))
        for batch in batches:
            found = []
            for account, asset, quantity, price in _rows(batch):
                if key != (account, asset):
                    key, number, position, cost = (account, asset), 0, 0, 0.0
                a, b, c = cost_step(position, quantity, price)
                number, position, cost = number + 1, position + quantity, (a * cost + b) / c
                found.append((number, position, cost if position else None))
            numbers, positions, costs = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(numbers, pa.int64()), pa.array(positions, pa.int64()), pa.array(costs, pa.float64())],
                [*batch.schema.names, "trade_no", "position", "average_cost"])

    return ranges.mapInArrow(fold, f"{_TRADES}, trade_no bigint, position bigint, average_cost double").select(*POSITION_COLUMNS)


def _rows(batch: pa.RecordBatch) -> Iterator[tuple[int, int, int, float]]:
    return zip(*(batch[name].to_pylist() for name in ("account_id", "asset_id", "quantity")), batch["price"].cast(pa.float64()).to_pylist())


def _arrivals(ranges: DataFrame) -> dict[int, State]:
    """The state in which each range finds the series that the range before it ends with: a few numbers a range."""

    def last_series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, number, position, alone = None, 0, 0, True
        for batch in batches:
            if len(batch):
                accounts, assets, quantities = (batch[name].to_numpy() for name in ("account_id", "asset_id", "quantity"))
                last = int(accounts[-1]), int(assets[-1])
                own = (accounts == last[0]) & (assets == last[1])
                alone = alone and bool(own.all()) and key in (None, last)
                if key != last:
                    key, number, position = last, 0, 0
                number += int(own.sum())
                position += int(quantities[own].sum(dtype=np.int64))
        if key:
            yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "account_id": key[0], "asset_id": key[1],
                                               "number": number, "position": position, "alone": alone}])

    ends = ranges.mapInArrow(last_series, "part bigint, account_id bigint, asset_id bigint, number bigint, position bigint, alone boolean")
    ends = sorted(ends.collect())
    series = {row.part: (row.account_id, row.asset_id) for row in ends}
    before, arriving = {}, (None, 0, 0)
    for row in ends:
        before[row.part] = arriving
        goes_on = row.alone and arriving[0] == series[row.part]
        arriving = series[row.part], row.number + goes_on * arriving[1], row.position + goes_on * arriving[2]

    def joint_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The last series' cost after the range, as share * cost before + own."""
        part = TaskContext.get().partitionId()
        share, own, position = 1.0, 0.0, before[part][2] if part in before and before[part][0] == series[part] else 0
        for batch in batches:
            mine = pc.and_(pc.equal(batch["account_id"], series[part][0]), pc.equal(batch["asset_id"], series[part][1]))
            for _, _, quantity, price in _rows(batch.filter(mine)):
                a, b, c = cost_step(position, quantity, price)
                share, own, position = a * share / c, (a * own + b) / c, position + quantity
        if part in series:
            yield pa.RecordBatch.from_pylist([{"part": part, "share": share, "own": own}])

    steps = {row.part: row for row in ranges.mapInArrow(joint_step, "part bigint, share double, own double").collect()}
    found, cost = {}, 0.0
    for row in ends:
        key, number, position = before[row.part]
        found[row.part] = key, number, position, cost
        cost = steps[row.part].share * (cost if key == series[row.part] else 0.0) + steps[row.part].own
    return found
