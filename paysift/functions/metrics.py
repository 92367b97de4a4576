"""Exact ratio arithmetic for reported metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(num: Column, den: Column, places: int = 4) -> Column:
    """``num / den`` rounded half up to ``places`` decimals, as a double; 0 when ``den`` is 0.

    The rounding is done on the exact rational in integer arithmetic, so a
    value that lies exactly halfway always rounds up, which rounding a
    binary double cannot promise.
    """
    scale = 10 ** places
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    q = F.call_function("div", n * (2 * scale) + d, d * 2)
    return F.when(d == 0, F.lit(0.0)).otherwise((q.cast("decimal(38,0)") / F.lit(scale)).cast("double"))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; 0 when ``den`` is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))
