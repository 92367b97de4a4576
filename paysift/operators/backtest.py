"""Backtest: how a model trained on the past does on the week that follows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions import features as fx
from paysift.operators import training
from paysift.session import checkpoint_root

HOURS_PER_WEEK = 168

BACKTEST = ("week int, train_rows bigint, train_fraud bigint, test_rows bigint, test_fraud bigint, "
            "roc_auc double, precision double, recall double, f1 double")


def backtest_by_week(tx: DataFrame, candidate: training.Candidate | None = None, seed: int = 42) -> DataFrame:
    """One row for each week but the earliest: a model fitted on all earlier weeks, tested on this one.

    Covers TRANSFER and CASH_OUT rows with a ``step``; missing balances stay
    in as values below all others. The metrics are null where the earlier weeks
    lack fraud or legitimate rows. Training rows are laid out by their id alone,
    so that later weeks do not even change the order in which a fit reads them.
    """
    spark = tx.sparkSession
    checkpoint_root(spark)
    candidate = candidate or training.boosted()
    week = (F.floor((F.col("step") - 1) / HOURS_PER_WEEK) + 1).cast("int")
    inputs = tx.where(F.col("step").isNotNull()).withColumns(
        {"week": week, "balance_diff_orig": fx.balance_diff_orig(), "orig_zero_end": fx.orig_zero_end()})
    rows = training.model_rows(inputs, candidate.features, keep=("week",), missing=training.MISSING).checkpoint()
    sizes = {r.week: (r.rows, r.fraud) for r in rows.groupBy("week").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(training.LABEL).alias("fraud")).collect()}

    def earlier(week: int) -> tuple[int, int]:
        return tuple(sum(part) for part in zip(*[size for w, size in sizes.items() if w < week], strict=True))

    def split(week: int) -> tuple[DataFrame, DataFrame]:
        parts = training.input_partitions(earlier(week)[0], len(candidate.features))
        train = rows.where(F.col("week") < week).repartition(parts, "txn_id").sortWithinPartitions("txn_id")
        return train, rows.where(F.col("week") == week)

    weeks = sorted(sizes)[1:]
    fitted = [w for w in weeks if 0 < earlier(w)[1] < earlier(w)[0]]
    trained = training.train_together([(candidate, *split(w)) for w in fitted], seed) if fitted else []
    found = {w: [t.metrics[m] for m in ("roc_auc", "precision_score", "recall_score", "f1_score")]
             for w, t in zip(fitted, trained, strict=True)}
    return spark.createDataFrame([(w, *earlier(w), *sizes[w], *[None if m is None else float(m) for m in found.get(w, [None] * 4)])
                                  for w in weeks], BACKTEST)
