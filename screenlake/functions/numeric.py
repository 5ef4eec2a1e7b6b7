"""Numeric column expressions: NaN handling, storage rounding and exact cents."""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so that no comparison can be fooled by it (NaN > 70 is true in Spark)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast(T.DoubleType()))


def storage_decimal(c: Column | str, precision: int, scale: int = 2) -> Column:
    """Round a double to ``decimal(precision, scale)``, or NULL when it does not fit.

    Spark converts a double to a decimal through its shortest decimal text and
    rounds half away from zero, so 10.505 becomes 10.51 and 1.005 becomes 1.01.
    NaN, infinities and values whose rounded magnitude needs more integer digits
    than the type allows all give NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast(T.DecimalType(precision, scale))


def is_whole(c: Column | str) -> Column:
    """True when a double has no fractional part (NaN and infinities are not whole)."""
    c = F.col(c) if isinstance(c, str) else c
    return (c % F.lit(1.0)) == F.lit(0.0)


def to_bigint_if_whole(c: Column | str) -> Column:
    """The value as bigint when it is whole and fits, else NULL."""
    c = F.col(c) if isinstance(c, str) else c
    # The largest bigint is no double, so a cast from there on would saturate instead of failing.
    fits = (c >= F.lit(-2.0 ** 63)) & (c < F.lit(2.0 ** 63))
    return F.when(is_whole(c) & fits, c.try_cast(T.LongType()))


def cents(c: Column | str, scale: int = 2) -> Column:
    """A fixed-scale decimal as an exact integer count of its smallest unit."""
    c = F.col(c) if isinstance(c, str) else c
    return (c * F.lit(10 ** scale)).cast(T.LongType())
