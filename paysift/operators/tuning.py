"""Search for the boosted model's settings."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.operators import training
from paysift.operators.sampling import stratified_folds
from paysift.session import checkpoint_root

DEPTHS = (4, 6, 8)
RATES = (0.05, 0.1, 0.2)

TUNING = ("max_depth int, learning_rate double, train_rows bigint, test_rows bigint, validation_auc double, "
          "chosen boolean, test_auc double")


def _auc(trained: training.TrainedCandidate) -> float | None:
    auc = trained.metrics["roc_auc"]
    return None if auc is None else float(auc)


def tune_boosted(train: DataFrame, test: DataFrame, depths=DEPTHS, rates=RATES, seed: int = 42,
                 **params) -> tuple[DataFrame, training.TrainedCandidate | None]:
    """One row per depth and learning rate, and the best setting's model fitted on all training rows.

    A fifth of the training rows judges the settings. The test rows are scored only
    by the chosen model; ties go to the smaller depth, then to the lower rate. If the
    rows to fit or to judge on lack a class, nothing is chosen and there is no model.
    ``params`` are further settings of ``training.boosted``.
    """
    spark = train.sparkSession
    checkpoint_root(spark)
    folds = stratified_folds(train, seed=seed).checkpoint()
    fitted, held = folds.where(F.col("fold") != 0).drop("fold"), folds.where(F.col("fold") == 0).drop("fold")
    settings = sorted(product(depths, rates))

    judged = all(part.select(training.LABEL).distinct().count() == 2 for part in (fitted, held))
    found = dict.fromkeys(settings)
    if judged:
        candidates = [training.boosted(depth=depth, rate=rate, **params) for depth, rate in settings]
        trained = training.train_together([(c, fitted, held) for c in candidates], seed)
        found = dict(zip(settings, map(_auc, trained), strict=True))
    best, winner = None, None
    if judged:
        best = max(settings, key=lambda s: (found[s], -s[0], -s[1]))
        winner = training.train_candidate(training.boosted(depth=best[0], rate=best[1], **params), train, test, seed, cv_folds=0)
    sizes = train.count(), test.count()
    rows = [(*s, *sizes, found[s], s == best, _auc(winner) if s == best else None) for s in settings]
    return spark.createDataFrame(rows, TUNING), winner
