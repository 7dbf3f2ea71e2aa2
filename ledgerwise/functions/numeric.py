"""Exact decimal arithmetic helpers.

Money is never a double. Means are computed as an exact decimal quotient with
at least 15 fractional digits before a single half-up rounding, so no double
rounding can move a result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def dec(precision: int, scale: int) -> T.DecimalType:
    return T.DecimalType(precision, scale)


def exact_mean(total: str | Column, count: str | Column) -> Column:
    """sum / count as a decimal with 15 fractional digits (null when count is 0)."""
    t = F.col(total) if isinstance(total, str) else total
    n = F.col(count) if isinstance(count, str) else count
    return F.try_divide(t, n.cast(T.DecimalType(20, 0)))


def round_half_up(col: Column, scale: int, precision: int) -> Column:
    """Half-up rounding (Spark's ``round``), cast to the declared output type."""
    return F.round(col, scale).cast(T.DecimalType(precision, scale))


def mean_half_up(total: str | Column, count: str | Column, scale: int, precision: int) -> Column:
    return round_half_up(exact_mean(total, count), scale, precision)
