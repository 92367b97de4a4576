"""Exact-size seeded samples, stratified splits and folds.

Every draw ranks rows by a seeded hash of their id (``hash_rank``), so the
chosen rows depend only on the seed, a purpose tag and the row ids: never
on partitioning or arrival order. Sizes are exact, and the only data that
reaches the driver are per-class counts.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions import features as fx
from paysift.functions.joins import join_small
from paysift.functions.ranking import ROWS_PER_BUCKET, hash_rank

ID = "txn_id"


def _class_counts(df: DataFrame, label: str) -> dict:
    return {r[label]: r["count"] for r in df.groupBy(label).count().collect()}


def sample_n(df: DataFrame, n: int, seed: int, purpose: str = "sample", id_col: str = ID,
             rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Exactly min(n, rows) distinct rows, uniformly without replacement."""
    ranked = hash_rank(df.withColumn("_quota", F.lit(int(n))), [], seed, purpose, [id_col],
                       limit_col="_quota", rows_per_bucket=rows_per_bucket)
    return ranked.drop("_quota", "rank")


def sample_per_group(df: DataFrame, group: str, quotas: DataFrame, seed: int, purpose: str,
                     id_col: str = ID, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """For each group, exactly its quota of rows (``quotas``: group, _quota) chosen uniformly."""
    with_quota = join_small(df, quotas, [group])
    ranked = hash_rank(with_quota, [group], seed, purpose, [id_col], limit_col="_quota",
                       rows_per_bucket=rows_per_bucket)
    return ranked.drop("_quota", "rank")


def sample_to_ratio(tx: DataFrame, ratio: int = 5, seed: int = 42, label: str = "is_fraud") -> DataFrame:
    """Every fraud row plus min(ratio x frauds, legitimate rows) legitimate rows chosen uniformly."""
    fraud = tx.where(F.col(label) == 1)
    legit = tx.where(F.col(label) == 0)
    n_fraud = fraud.count()
    return fraud.unionByName(sample_n(legit, ratio * n_fraud, seed, "ratio"))


def sample_per_class(tx: DataFrame, cap: int = 5000, seed: int = 42, label: str = "is_fraud") -> DataFrame:
    """Among scorable rows, up to ``cap`` rows of each class, uniformly without replacement."""
    scorable = tx.where(fx.is_scorable())
    quotas = scorable.groupBy(label).count().select(label, F.least(F.col("count"), F.lit(int(cap))).alias("_quota"))
    return sample_per_group(scorable, label, quotas, seed, "per_class")


def limit_batch(tx: DataFrame, n: int = 200_000, seed: int = 0) -> DataFrame:
    """Cap a scoring run at ``n`` scorable transactions without favouring any order."""
    return sample_n(tx.where(fx.is_scorable()), n, seed, "batch_cap")


def downsample_majority(features: DataFrame, cap: int = 200_000, seed: int = 42,
                        label: str = "is_fraud") -> DataFrame:
    """Every fraud row plus at most ``cap`` uniformly chosen legitimate rows."""
    fraud = features.where(F.col(label) == 1)
    legit = features.where(F.col(label) == 0)
    return fraud.unionByName(sample_n(legit, cap, seed, "snapshot"))


def split_quotas(counts: dict, test_fraction: float = 0.2) -> dict:
    """Train rows per class: n_train = n - ceil(f n), shared out by largest remainder."""
    n = sum(counts.values())
    n_train = n - math.ceil(test_fraction * n)
    if n == 0:
        return {}
    base = {c: (k * n_train) // n for c, k in counts.items()}
    rest = n_train - sum(base.values())
    order = sorted(counts, key=lambda c: (-((counts[c] * n_train) % n), str(c)))
    for c in order[:rest]:
        base[c] += 1
    return base


def stratified_split(rows: DataFrame, test_fraction: float = 0.2, seed: int = 42, label: str = "is_fraud",
                     id_col: str = ID, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Every row with ``part`` 'train' or 'test', class shares kept, exact sizes."""
    counts = _class_counts(rows, label)
    train = split_quotas(counts, test_fraction)
    spark = rows.sparkSession
    label_type = rows.schema[label].dataType.simpleString()
    quotas = spark.createDataFrame([(c, counts[c] - train[c]) for c in counts], f"{label} {label_type}, _test long")
    ranked = hash_rank(join_small(rows, quotas, [label]), [label], seed, "split", [id_col],
                       rows_per_bucket=rows_per_bucket)
    part = F.when(F.col("rank") <= F.col("_test"), F.lit("test")).otherwise(F.lit("train"))
    return ranked.withColumn("part", part).drop("rank", "_test")


def stratified_folds(rows: DataFrame, k: int = 5, seed: int = 42, label: str = "is_fraud", id_col: str = ID,
                     rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Every row with ``fold`` in 0..k-1; per class, fold sizes differ by at most one."""
    ranked = hash_rank(rows, [label], seed, "folds", [id_col], rows_per_bucket=rows_per_bucket)
    return ranked.withColumn("fold", ((F.col("rank") - 1) % k).cast("int")).drop("rank")


def type_encoding(features: DataFrame, col: str = "type") -> DataFrame:
    """Codes for the types present, numbered in ascending byte order of the names from 0."""
    types = sorted(r[col] for r in features.select(col).distinct().collect() if r[col] is not None)
    return features.sparkSession.createDataFrame(list(zip(types, range(len(types)))), f"{col} string, code int")


def balanced_class_weights(rows: DataFrame, label: str = "is_fraud") -> DataFrame:
    """Per-row weight n / (classes x class rows), so each class carries equal total weight."""
    counts = rows.groupBy(label).count()
    everything = Window.partitionBy()
    k = F.count(F.lit(1)).over(everything)
    n = F.sum("count").over(everything)
    weights = counts.select(label, (n / (k * F.col("count"))).alias("weight"))
    return join_small(rows, weights, [label])
