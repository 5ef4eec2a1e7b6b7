"""Text formatting for the digest."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def one_decimal(c: Column | str) -> Column:
    """A double to one decimal, from its exact binary value, ties to even (81.25 gives 81.2).

    ``format_number`` rounds half to even on the exact value, as Python's
    ``f"{x:.1f}"`` does; ``format_string('%.1f')`` would round half up instead.
    RSI never reaches 1,000, so no grouping separator appears.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.format_number(c, 1)
