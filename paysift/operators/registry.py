"""Model registry: champion selection, promotion and version names.

The registry is append-only. A retried training task logs the same run and
algorithm again with a later time; only the latest row of each run and
algorithm counts. Promotions are appended to their own table and the
champion flag is derived from the latest one, because Parquet tables cannot
be updated in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysift.functions.joins import join_small
from paysift.schemas import ALGORITHM_PRIORITY
from paysift.sources.tables import read_if_present

PROMOTIONS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("algorithm", T.StringType()),
    T.StructField("trained_at", T.TimestampNTZType()),
    T.StructField("promoted_at", T.TimestampNTZType()),
])


def algorithm_priority(col: str = "algorithm") -> Column:
    """Tie order between algorithms with equal AUC: lower wins."""
    expr = F.lit(len(ALGORITHM_PRIORITY))
    for rank, name in reversed(list(enumerate(ALGORITHM_PRIORITY))):
        expr = F.when(F.col(col) == name, F.lit(rank)).otherwise(expr)
    return expr


def latest_per_algorithm(runs: DataFrame) -> DataFrame:
    """The latest-logged row of each (run_id, algorithm)."""
    latest = F.max_by(F.struct(*runs.columns), F.col("trained_at"))
    return runs.groupBy("run_id", "algorithm").agg(latest.alias("r")).select("r.*")


def select_champion(runs: DataFrame) -> DataFrame:
    """Per run, the algorithm with the highest stored AUC; ties to logreg, forest, boosting."""
    candidates = latest_per_algorithm(runs).where(F.col("roc_auc").isNotNull())
    best = F.max_by(F.struct("algorithm", "model_version", "model_path", "roc_auc", "trained_at"),
                    F.struct(F.col("roc_auc"), -algorithm_priority()))
    return candidates.groupBy("run_id").agg(best.alias("w")).select("run_id", "w.*")


def promotions_from_registry(runs: DataFrame) -> DataFrame:
    """One promotion per run that has a winner, stamped with the run's latest log time."""
    winners = select_champion(runs)
    run_times = runs.groupBy("run_id").agg(F.max("trained_at").alias("promoted_at"))
    return join_small(winners, run_times, ["run_id"]).select("run_id", "algorithm", "trained_at", "promoted_at")


def latest_promotion(promotions: DataFrame) -> DataFrame:
    """The promotion in force: the latest by time, then by run id."""
    last = F.max_by(F.struct("run_id", "algorithm", "trained_at"), F.struct("promoted_at", "run_id"))
    return promotions.agg(last.alias("p")).where(F.col("p").isNotNull()).select("p.*")


def flag_champion(runs: DataFrame, promotions: DataFrame) -> DataFrame:
    """Every registry row with ``is_champion``: true only for the latest promotion's row."""
    current = latest_promotion(promotions).withColumn("is_champion", F.lit(True))
    keys = ["run_id", "algorithm", "trained_at"]
    flagged = join_small(runs, current, keys, "left")
    # A row logged twice is flagged once.
    copy = F.row_number().over(Window.partitionBy(*keys).orderBy("model_version", "model_path"))
    return (flagged.withColumn("_copy", copy)
            .withColumn("is_champion", F.coalesce("is_champion", F.lit(False)) & (F.col("_copy") == 1)).drop("_copy"))


def promote_champion(runs: DataFrame, promotions: DataFrame | None = None) -> DataFrame:
    """Registry rows with the champion flag, from the given or derived promotions."""
    promotions = promotions if promotions is not None else promotions_from_registry(runs)
    return flag_champion(runs, promotions).select(
        "run_id", "algorithm", "trained_at", "model_version", "roc_auc", "is_champion")


def current_champion(runs: DataFrame, promotions: DataFrame | None = None) -> DataFrame:
    """The single model scorers must load; no row when no run has a winner."""
    promotions = promotions if promotions is not None else promotions_from_registry(runs)
    return (flag_champion(runs, promotions).where("is_champion")
            .select("run_id", "algorithm", "model_version", "model_path", "roc_auc"))


def latest_of_algorithm(runs: DataFrame, algorithm: str) -> DataFrame:
    """The most recently logged model of one algorithm (the variant scorer's lookup)."""
    pick = F.max_by(F.struct(*runs.columns), F.col("trained_at"))
    return (runs.where(F.col("algorithm") == algorithm).agg(pick.alias("r"))
            .where(F.col("r").isNotNull()).select("r.*"))


def model_version_names(runs: DataFrame) -> DataFrame:
    """Per stored model path: the version it names, and whether several runs wrote it."""
    last = F.max_by(F.col("run_id"), F.struct("trained_at", "run_id"))
    per_path = runs.groupBy("model_path").agg(
        F.count_distinct("run_id").alias("runs"), last.alias("last_run_id"))
    name = F.regexp_replace(F.regexp_extract(F.col("model_path"), r"([^/]*)$", 1), r"\.pkl$", "")
    return per_path.select(
        "model_path",
        name.alias("version_from_path"),
        "runs",
        (F.col("runs") > 1).alias("overwritten"),
        "last_run_id",
    ).withColumn("unique_version", F.concat(F.substring_index("version_from_path", "_", 1), F.lit("_"),
                                            F.col("last_run_id")))


def model_version(algorithm_prefix: str, run_id: str) -> str:
    """The version name of a run's model: ``<prefix>_<full run id>``, unique per run."""
    return f"{algorithm_prefix}_{run_id}"


def record_promotions(spark: SparkSession, runs: DataFrame, path: str) -> DataFrame:
    """Append the promotions that the registry implies and ``path`` lacks; returns all recorded ones."""
    recorded = read_if_present(spark, path, PROMOTIONS)
    new = promotions_from_registry(runs)
    if recorded is not None:
        new = new.join(recorded, PROMOTIONS.fieldNames(), "left_anti")
    new.coalesce(1).write.mode("append").parquet(path)
    return spark.read.schema(PROMOTIONS).parquet(path)


def append_promotion(spark: SparkSession, path: str, run_id: str, algorithm: str, trained_at,
                     promoted_at) -> None:
    """Record a promotion, after the model it names has been stored."""
    row = [(run_id, algorithm, trained_at, promoted_at)]
    spark.createDataFrame(row, PROMOTIONS).write.mode("append").parquet(path)
