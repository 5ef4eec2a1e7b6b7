"""Column expressions shared by the operators; all are Spark built-ins."""

from screenlake.functions.numeric import (
    cents, nan_to_null, storage_decimal, is_whole, to_bigint_if_whole,
)
from screenlake.functions.dates import (
    date_from_vendor_ts, day_first_date, canonical_time, long_date,
)
from screenlake.functions.text import one_decimal

__all__ = [
    "cents", "nan_to_null", "storage_decimal", "is_whole", "to_bigint_if_whole",
    "date_from_vendor_ts", "day_first_date", "canonical_time", "long_date", "one_decimal",
]
