"""Calibration: the fraud rate that a model's scores stand for.

Oversampling and class weights push scores up, so a score of 0.5 may mean a
fraud rate of a few percent. The calibrated rate is the best fit to the labels
among all rates that never fall as the score rises.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.operators.evaluation import score_counts


def pool_rates(pairs: list[int], frauds: list[int]) -> np.ndarray:
    """Rates in order of rising scores: neighbours that would make the rate fall are pooled.

    Rates are compared as products of whole numbers, so rounding decides nothing.
    """
    pools: list[tuple[int, int, int]] = []
    for count, positive in zip(pairs, frauds, strict=True):
        scores = 1
        while pools and pools[-1][1] * count >= positive * pools[-1][0]:
            below = pools.pop()
            count, positive, scores = count + below[0], positive + below[1], scores + below[2]
        pools.append((count, positive, scores))
    return np.repeat([positive / count for count, positive, _ in pools], [scores for *_, scores in pools])


def calibrate_scores(pairs: DataFrame) -> DataFrame:
    """One row per ``model_version`` and distinct ``score`` with its pairs, frauds and calibrated ``fraud_rate``.

    ``pairs`` holds ``model_version``, ``score`` and a 0/1 ``label``. Scores
    have four decimals, so a version has at most some ten thousand distinct
    ones; they are counted before a version meets in one task.
    """
    counts = score_counts(pairs).select("model_version", F.col("score").cast("decimal(6,4)").alias("score"),
                                        (F.col("pos") + F.col("neg")).alias("pairs"), F.col("pos").alias("frauds"))

    def pool(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("score")
        return rows.assign(fraud_rate=pool_rates(rows["pairs"].tolist(), rows["frauds"].tolist()))

    return counts.groupBy("model_version").applyInPandas(
        pool, "model_version string, score decimal(6,4), pairs bigint, frauds bigint, fraud_rate double")
