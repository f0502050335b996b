"""Cutting times held as epoch-millisecond doubles into buckets.

Any finite double is a valid time, so buckets stay doubles: the bucket number
of a time like 1e300 fits no integer type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Up to this multiple of a bucket's width, neighbouring buckets have different numbers.
_COUNTABLE = float(1 << 52)

# Largest |epoch ms| that a timestamp holds, in microseconds.
TIMESTAMP_MS = 9.2e15


def timestamp_of(t: Column, width: int = 1) -> Column:
    """Start of the stretch of ``width`` milliseconds that a time lies in, as a timestamp; NULL if none can hold it."""
    start = F.floor(t / F.lit(float(width))) * F.lit(width)
    return F.when(F.abs(t) < F.lit(TIMESTAMP_MS), F.timestamp_millis(start.cast("long")))


def time_bucket(t: Column, width: float) -> Column:
    """Number of the bucket of ``width`` that a finite time lies in, rising with time.

    Times so large that doubles cannot tell their neighbours within a bucket's
    width are buckets of their own.
    """
    w = float(width)
    return F.when(F.abs(t) <= F.lit(w * _COUNTABLE), F.floor(t / F.lit(w)).cast("double")).otherwise(t)
