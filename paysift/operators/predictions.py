"""Views over stored predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def iso_time(col: str) -> Column:
    """ISO 8601 text without zone: seconds, plus six fraction digits only when not zero."""
    base = F.date_format(F.col(col), "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(F.col(col), "SSSSSS")
    return F.when(frac == "000000", base).otherwise(F.concat(base, F.lit("."), frac))


def prediction_responses(predictions: DataFrame) -> DataFrame:
    """Stored predictions rendered as the scoring service's response records."""
    return predictions.select(
        "prediction_id", "txn_id",
        F.col("fraud_probability").cast("double").alias("fraud_probability"),
        "is_fraud", "threshold_used", "model_version",
        iso_time("scored_at").alias("scored_at"))


def latest_prediction_per_transaction(predictions: DataFrame) -> DataFrame:
    """The most recent score of each transaction, across batch and online sources.

    A ``max_by`` aggregation rather than a window, so a transaction scored
    very many times is combined map-side instead of sorted in one task.
    """
    cols = ["prediction_id", "source", "model_version", "fraud_probability", "is_fraud", "scored_at"]
    latest = F.max_by(F.struct(*cols), F.struct("scored_at", "prediction_id"))
    return (predictions.where(F.col("txn_id").isNotNull()).groupBy("txn_id")
            .agg(latest.alias("p"), F.count(F.lit(1)).alias("times_scored"))
            .select("txn_id", *[f"p.{c}" for c in cols], "times_scored"))
