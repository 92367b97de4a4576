"""Joins whose broadcast side is size-checked first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast to every executor. The small
# sides here are per-file, per-group or per-bucket tables of short rows, so this
# keeps a broadcast to tens of megabytes.
MAX_BROADCAST_ROWS = 500_000


def join_small(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner",
               max_rows: int = MAX_BROADCAST_ROWS, null_safe: bool = True) -> DataFrame:
    """Join ``big`` with ``small`` on equal ``on`` columns.

    ``small`` is cached and counted; under ``max_rows`` rows it is broadcast
    so ``big`` is not shuffled, otherwise the join is left to a shuffled
    sort-merge join (with adaptive skew splitting). With ``null_safe`` keys
    that are both null match, as grouping keys do.
    """
    small = small.cache()
    fits = small.count() <= max_rows
    if not null_safe:
        return big.join(F.broadcast(small) if fits else small, on, how)
    renamed = small.select(*[F.col(c).alias(f"_r_{c}") for c in on],
                           *[c for c in small.columns if c not in on])
    right = F.broadcast(renamed) if fits else renamed
    cond = [big[c].eqNullSafe(right[f"_r_{c}"]) for c in on]
    return big.join(right, cond, how).drop(*[f"_r_{c}" for c in on])
