"""Equal-weight bins for boosted trees, so that rows alike to the trees are fitted as one weighted row.

Trees only compare a feature with a few thresholds. Once these are fixed, rows in the
same bins are the same row to every tree, and their number grows much more slowly
than the table: hundreds of passes then read the distinct ones alone.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions.ranking import seeded_hash

# Rows whose values propose the thresholds; every row takes part in choosing among them.
THRESHOLD_ROWS = 50_000


def thresholds(values: np.ndarray, weights: np.ndarray, bins: int) -> list[float]:
    """Midpoints between neighbouring values that cut the weight into about equal bins; all of them if they are few."""
    found, where = np.unique(values, return_inverse=True)
    middles = (found[:-1] + found[1:]) / 2
    if len(middles) < bins:
        return middles.tolist()
    upto = np.cumsum(np.bincount(where, weights))
    stride, chosen = upto[-1] / bins, []
    for i, middle in enumerate(middles):
        target = stride * (len(chosen) + 1)
        if abs(upto[i] - target) < abs(upto[i + 1] - target):
            chosen.append(float(middle))
    return chosen


def fit_bins(rows: DataFrame, features: list[str], weight: str, bins: int, seed: int) -> Bucketizer:
    """Turns each feature into the number of its bin, in a column named ``<feature>_bin``."""
    every = max(rows.count() // THRESHOLD_ROWS, 1)
    proposing = rows.where(F.pmod(seeded_hash(seed, "thresholds", "txn_id"), F.lit(every)) == 0).select(
        *[F.col(f).cast("double").alias(f) for f in features], F.col(weight).cast("double").alias("_weight")).toPandas()
    # A feature with one value needs some threshold; no tree will use it.
    cuts = [thresholds(proposing[f].to_numpy(), proposing["_weight"].to_numpy(), bins) or [0.0] for f in features]
    return Bucketizer(splitsArray=[[-float("inf"), *c, float("inf")] for c in cuts], inputCols=features,
                      outputCols=[f"{f}_bin" for f in features], handleInvalid="keep")


def grouped(rows: DataFrame, bins: Bucketizer, label: str, weight: str) -> DataFrame:
    """One row for each combination of bins and label, with the summed weight of its rows and their number ``n``."""
    # Bins come described as categories, whose order trees would ignore.
    numbers = [F.col(c).alias(c, metadata={}) for c in bins.getOutputCols()]
    return bins.transform(rows).select(*numbers, label, weight).groupBy(*bins.getOutputCols(), label, F.col(weight).alias("_each")).agg(
        (F.count(F.lit(1)) * F.col("_each")).alias(weight), F.count(F.lit(1)).alias("n")).drop("_each")
