"""Scoring transactions and requests with a stored model bundle.

Scoring is a narrow transformation (no shuffle): model inputs are derived
with the shared feature expressions, the stored pipeline encodes the type,
assembles the vector and predicts. Rows with a missing input go to a
rejects output instead of being scored.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysift.functions import features as fx
from paysift.functions.joins import join_small
from paysift.operators import registry
from paysift.operators.training import load_bundle, positive_score
from paysift.schemas import FULL_FEATURES, PREDICTIONS
from paysift.session import checkpoint_root
from paysift.sources.committed import CommittedTable

DEFAULT_THRESHOLD = 0.5

PREDICTION_COLUMNS = ["txn_id", "type", "amount", "old_balance_orig", "new_balance_orig", "old_balance_dest",
                      "new_balance_dest", "fraud_probability", "is_fraud", "threshold_used", "model_version",
                      "source", "scored_at"]

# Sources of predictions, which share one table: those of a batch run replace the last run's, online ones add up.
BATCH, ONLINE = "batch", "api"


def predictions_table(spark: SparkSession, path: str) -> CommittedTable:
    """The table at ``path`` that batch and online scoring write to; rows scored online have a ``request_id``."""
    fields = [f for f in PREDICTIONS.fields if f.name != "prediction_id"]
    return CommittedTable(spark, path, T.StructType([T.StructField("request_id", T.LongType()), *fields]))


def as_predictions(scored: DataFrame, table: CommittedTable) -> DataFrame:
    """Scored rows in the form in which predictions are stored; numbers too large for their column become null."""
    def stored(field: T.StructField):
        if field.name not in scored.columns:
            return F.lit(None).cast(field.dataType).alias(field.name)
        value = F.col(field.name)
        if isinstance(field.dataType, T.DecimalType):
            value = F.round(value.try_cast("decimal(38,10)"), field.dataType.scale)
        return value.try_cast(field.dataType).alias(field.name)

    return scored.select(*[stored(f) for f in table.schema.fields])


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def model_inputs(rows: DataFrame, features, cold_start: bool = False) -> DataFrame:
    """Model input columns (doubles) for the features a bundle reads; ``type`` is kept for its encoder.

    With ``cold_start`` the history features take their cold-start constants.
    """
    derived = {
        "balance_diff_orig": fx.balance_diff_orig().cast("double"),
        "balance_diff_dest": fx.balance_diff_dest().cast("double"),
        "orig_zero_start": fx.orig_zero_start().cast("double"),
        "orig_zero_end": fx.orig_zero_end().cast("double"),
    }
    if cold_start:
        derived.update({"is_high_amount": F.lit(0.0), "account_tx_count": F.lit(1.0),
                        "account_cashout_count": F.lit(0.0)})
    cols = []
    for name in features:
        if name == "type_code":
            continue
        cols.append((derived[name] if name in derived else F.col(name).cast("double")).alias(f"_in_{name}"))
    out = rows.select("*", *cols)
    inputs = [c for c in features if c != "type_code"]
    return out.withColumn("_complete", fx.all_not_null([f"_in_{c}" for c in inputs]) & fx.is_scorable())


def input_frame(inputs: DataFrame, features, keep=()) -> DataFrame:
    """The columns that a stored pipeline reads, under its own names, beside the kept ones."""
    return inputs.select(*keep, "type", *[F.col(f"_in_{c}").alias(c) for c in features if c != "type_code"])


def apply_model(model: PipelineModel, inputs: DataFrame, features, keep: list[str], threshold: float,
                model_version: str, scored_at, source: str) -> DataFrame:
    """Probability, rounded score and decision for complete input rows, with ``keep`` columns carried.

    The decision compares the unrounded probability with the threshold.
    """
    frame = input_frame(inputs, features, [F.col(c).alias(f"_keep_{c}") for c in keep])
    scored = positive_score(model.transform(frame))
    prob = F.least(F.greatest(F.col("score"), F.lit(0.0)), F.lit(1.0))
    return scored.select(
        *[F.col(f"_keep_{c}").alias(c) for c in keep],
        F.round(prob, 4).cast("decimal(6,4)").alias("fraud_probability"),
        (prob >= F.lit(float(threshold))).alias("is_fraud"),
        F.lit(float(threshold)).alias("threshold_used"),
        F.lit(model_version).alias("model_version"),
        F.lit(source).alias("source"),
        F.lit(scored_at).cast("timestamp_ntz").alias("scored_at"))


def choose_threshold(argument: float | None, stored: float | None) -> float:
    """The argument, else the model's stored threshold, else 0.5."""
    if argument is not None:
        return float(argument)
    if stored is not None:
        return float(stored)
    return DEFAULT_THRESHOLD


def load_champion(spark: SparkSession, runs: DataFrame, promotions: DataFrame | None = None):
    """The current champion's registry row and bundle; fails when there is none."""
    champ = registry.current_champion(runs, promotions).first()
    if champ is None:
        raise RuntimeError("no champion model: nothing can be scored")
    model, meta = load_bundle(spark, champ.model_path)
    return champ, model, meta


def batch_score(spark: SparkSession, transactions: DataFrame, runs: DataFrame, predictions: CommittedTable,
                rejects_path: str, promotions: DataFrame | None = None, threshold: float | None = None,
                scored_at=None) -> DataFrame:
    """Score every scorable transaction with the champion and replace the batch predictions.

    The champion is loaded once. Rows with a missing input are written to
    ``rejects_path``. The new batch predictions take the place of the old ones all
    at once, also where there is nothing to score; online ones stay.
    """
    champ, model, meta = load_champion(spark, runs, promotions)
    return score_and_write(spark, transactions, model, list(meta.features), choose_threshold(threshold, meta.threshold),
                           champ.model_version, predictions, rejects_path, scored_at or _now())


def score_and_write(spark: SparkSession, transactions: DataFrame, model: PipelineModel, features,
                    threshold: float, model_version: str, predictions: CommittedTable, rejects_path: str,
                    scored_at, cold_start: bool = False) -> DataFrame:
    inputs = model_inputs(transactions.where(fx.is_scorable()), features, cold_start).cache()
    inputs.where(~F.col("_complete")).select(
        "txn_id", "type", "amount", "old_balance_orig", "new_balance_orig", "old_balance_dest", "new_balance_dest",
        F.lit("missing model input").alias("reason")).write.mode("overwrite").parquet(rejects_path)
    keep = ["txn_id", "type", "amount", "old_balance_orig", "new_balance_orig", "old_balance_dest", "new_balance_dest"]
    scored = apply_model(model, inputs.where("_complete"), features, keep, threshold, model_version, scored_at,
                         BATCH)
    predictions.write(as_predictions(scored, predictions), BATCH, replace=True)
    inputs.unpersist()
    return predictions.read(BATCH).select(*PREDICTION_COLUMNS)


def score_files(spark: SparkSession, loaded: DataFrame, files: DataFrame, runs: DataFrame, predictions: CommittedTable,
                out_root: str, promotions: DataFrame | None = None, scored_at=None) -> DataFrame:
    """Score the loaded rows of ``files`` (column ``source_file``) and add them to the batch predictions.

    Files that were scored before are left out: the commit that adds the scores also
    names their files. Rows with a missing input go to ``rejects`` under ``out_root``.
    Returns the new scores with the file and line that each came from.
    """
    champ, model, meta = load_champion(spark, runs, promotions)
    features, run = list(meta.features), uuid.uuid4().hex
    checkpoint_root(spark)
    named = files.select("source_file", F.concat(F.lit("file:"), "source_file").alias("key"))
    new = named.join(predictions.keys(), "key", "left_anti").checkpoint()
    rows = join_small(loaded.where(fx.is_scorable()), new.select("source_file"), ["source_file"], "left_semi", null_safe=False)
    inputs = model_inputs(rows, features)
    keep = ["source_file", "line_no", *PREDICTION_COLUMNS[:7]]
    inputs.where(~F.col("_complete")).select(*keep, F.lit("missing model input").alias("reason")) \
        .write.parquet(f"{out_root}/rejects/{run}")
    scored = apply_model(model, inputs.where("_complete"), features, keep, choose_threshold(None, meta.threshold),
                         champ.model_version, scored_at or _now(), BATCH)
    scored.select("source_file", "line_no", *PREDICTION_COLUMNS).write.parquet(f"{out_root}/scores/{run}")
    stored = spark.read.parquet(f"{out_root}/scores/{run}")
    predictions.write(as_predictions(stored, predictions), BATCH, keys=new.select("key"))
    return stored


def batch_score_cold_start(spark: SparkSession, transactions: DataFrame, runs: DataFrame, predictions: CommittedTable,
                           rejects_path: str, threshold: float | None = None, scored_at=None) -> DataFrame:
    """Score with the latest boosted model on thirteen features, history set to cold-start constants."""
    latest = registry.latest_of_algorithm(runs, "xgboost").first()
    if latest is None:
        raise RuntimeError("no boosted model in the registry")
    model, meta = load_bundle(spark, latest.model_path)
    features = list(meta.features) if meta.features else list(FULL_FEATURES)
    return score_and_write(spark, transactions, model, features, choose_threshold(threshold, meta.threshold),
                           latest.model_version, predictions, rejects_path, scored_at or _now(),
                           cold_start=True)


def feature_importances(model: PipelineModel, features, rows: DataFrame) -> DataFrame:
    """Normalised importances of a bundle's classifier, named by the bundle's own feature list.

    Tree models report split importances. A linear model reports the size of its
    coefficients times how far each feature varies over ``rows`` (transactions), so
    that features in large units are not taken for unimportant ones.
    """
    classifier = model.stages[-1]
    if hasattr(classifier, "featureImportances"):
        values, method = classifier.featureImportances.toArray(), "split_importance"
    else:
        inputs = input_frame(model_inputs(rows, features).where("_complete"), features)
        spread = PipelineModel(model.stages[:-1]).transform(inputs).agg(Summarizer.std(F.col("features")).alias("std")).first()["std"]
        values, method = abs(classifier.coefficients.toArray() * spread.toArray()), "scaled_coefficient"
    total = values.sum() or 1.0
    found = sorted(((f, float(v / total), method) for f, v in zip(features, values, strict=True)), key=lambda r: -r[1])
    return rows.sparkSession.createDataFrame(found, "feature string, importance double, method string")
