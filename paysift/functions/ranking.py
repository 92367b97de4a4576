"""Exact ranks and running sums that never put a whole group in one task.

A window over a whole class or over all scores runs in a single task. These
helpers split each group into ordered buckets, rank or sum inside each
bucket with a window, and add the totals of all earlier buckets, which come
from a small per-bucket table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions.joins import join_small

# Target rows handled by one bucket's window.
ROWS_PER_BUCKET = 2_000_000


def seeded_hash(seed: int, purpose: str, *id_cols: str):
    """A pseudo-random 64-bit key per row, fixed by seed, purpose and row id.

    The purpose tag keeps draws made for different reasons independent.
    The key depends only on the row's own values, so it does not change
    with partitioning or with the order rows arrive in.
    """
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), *[F.col(c) for c in id_cols])


def _bucket_bits(max_group_rows: int, rows_per_bucket: int) -> int:
    if max_group_rows <= rows_per_bucket:
        return 0
    return min(20, math.ceil(math.log2(max_group_rows / rows_per_bucket)))


def hash_rank(df: DataFrame, group_cols: list[str], seed: int, purpose: str,
              id_cols: list[str], limit_col: str | None = None,
              rows_per_bucket: int = ROWS_PER_BUCKET, rank_col: str = "rank") -> DataFrame:
    """Rank rows 1..n within each group in a seeded random order.

    The order is by ``seeded_hash`` then the id columns, so it is a uniform
    random permutation fixed by the seed. Groups are split into hash-prefix
    buckets of about ``rows_per_bucket`` rows; only the bucket windows sort
    rows, and bucket offsets come from a per-bucket count table.

    With ``limit_col`` (a column on ``df`` holding each group's quota) the
    result keeps only rows with rank <= quota, and whole buckets past the
    quota are dropped before any sorting.
    """
    key = "_rank_key"
    bucket = "_rank_bucket"
    raw = seeded_hash(seed, purpose, *id_cols)
    # Sorting the hash with its sign bit flipped is sorting it as unsigned, the
    # same order the unsigned hash-prefix buckets follow.
    df = df.withColumn(key, raw.bitwiseXOR(F.lit(-(2 ** 63))))
    group_sizes = df.groupBy(*group_cols).count()
    max_rows = group_sizes.agg(F.max("count")).first()[0] or 0
    bits = _bucket_bits(max_rows, rows_per_bucket)
    if bits == 0:
        df = df.withColumn(bucket, F.lit(0))
    else:
        df = df.withColumn(bucket, F.shiftrightunsigned(raw, 64 - bits).cast("int"))

    keys = group_cols + [bucket]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_bucket_rows"))
    before = Window.partitionBy(*group_cols).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0)).alias("_offset"))
    ranked = join_small(df, offsets, keys)
    if limit_col is not None:
        ranked = ranked.where(F.col("_offset") < F.col(limit_col))
    inner = Window.partitionBy(*keys).orderBy(key, *id_cols)
    ranked = ranked.withColumn(rank_col, F.col("_offset") + F.row_number().over(inner))
    if limit_col is not None:
        ranked = ranked.where(F.col(rank_col) <= F.col(limit_col))
    return ranked.drop(key, bucket, "_offset")


def running_sums(df: DataFrame, group_cols: list[str], order_col: str, value_cols: list[str],
                 descending: bool = False, buckets: int = 64, prefix: str = "cum_",
                 rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Inclusive running sums of ``value_cols`` in ``order_col`` order within groups.

    ``order_col`` must be numeric and distinct within a group (aggregate
    first). Rows are split into ordered buckets by approximate per-group
    quantiles of ``order_col``; a window sums inside each bucket and the
    totals of the earlier buckets are added from a small table, so no task
    holds a whole group. The number of buckets follows the largest group
    (about ``rows_per_bucket`` rows each, at most ``buckets``), so groups
    that fit one task are summed in one window with no split.
    """
    bucket = "_sum_bucket"
    synthetic = not group_cols
    if synthetic:
        group_cols = ["_sum_group"]
        df = df.withColumn("_sum_group", F.lit(0))
    largest = df.groupBy(*group_cols).count().agg(F.max("count")).first()[0] or 0
    buckets = max(1, min(buckets, math.ceil(largest / rows_per_bucket)))
    fractions = [i / buckets for i in range(1, buckets)]
    if fractions:
        bounds = df.groupBy(*group_cols).agg(
            F.percentile_approx(F.col(order_col).cast("double"), fractions, 10_000).alias("_bounds"))
        df = join_small(df, bounds, group_cols)
        position = F.size(F.filter("_bounds", lambda b: b < F.col(order_col).cast("double")))
        df = df.withColumn(bucket, position).drop("_bounds")
    else:
        df = df.withColumn(bucket, F.lit(0))
    if descending:
        df = df.withColumn(bucket, F.lit(buckets - 1) - F.col(bucket))
    keys = group_cols + [bucket]
    totals = df.groupBy(*keys).agg(*[F.sum(v).alias(f"_tot_{v}") for v in value_cols])
    before = Window.partitionBy(*group_cols).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, *[F.coalesce(F.sum(f"_tot_{v}").over(before), F.lit(0)).alias(f"_off_{v}")
                                     for v in value_cols])
    df = join_small(df, offsets, keys)
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    inner = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    for v in value_cols:
        df = df.withColumn(f"{prefix}{v}", F.col(f"_off_{v}") + F.sum(v).over(inner))
    df = df.drop(bucket, *[f"_off_{v}" for v in value_cols])
    return df.drop("_sum_group") if synthetic else df
