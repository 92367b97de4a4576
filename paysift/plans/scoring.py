"""The daily run: load what was delivered, then score what is new."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.operators import scoring
from paysift.plans.ingest import LoadTarget, load_pending_files
from paysift.sources.committed import CommittedTable


def load_and_score(spark: SparkSession, lines: DataFrame, prior_log: DataFrame, transactions: DataFrame, target: LoadTarget,
                   runs: DataFrame, predictions: CommittedTable, out_root: str, promotions: DataFrame | None = None) -> DataFrame:
    """Load every pending file, then score the loaded files that have no scores yet; returns the new scores.

    The load stands even if scoring fails, for example for want of a champion. The
    next run then scores those files too, and no file is ever loaded or scored twice.
    """
    load_pending_files(spark, lines, prior_log, target, base_transactions=transactions)
    files = target.audit().where(F.col("status") == "success").select("source_file").distinct()
    return scoring.score_files(spark, target.loaded(), files, runs, predictions, out_root, promotions)
