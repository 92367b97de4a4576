"""Oversampling queries over the scorable transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions import features as fx
from paysift.operators.neighbours import nearest_neighbours
from paysift.operators.smote import smote
from paysift.schemas import SERVING_FEATURES
from paysift.session import checkpoint_root
from paysift.sources.tables import read_table

SEED = 42


def serving_rows(tx: DataFrame) -> DataFrame:
    """Scorable transactions with complete serving features and their label."""
    cols = fx.serving_columns()
    rows = tx.where(fx.is_scorable()).select("txn_id", *[c.alias(n) for n, c in cols.items()], "is_fraud")
    return rows.where(fx.all_not_null(list(cols)) & F.col("is_fraud").isin(0, 1))


def minority_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fraud row, its five nearest other fraud rows in the serving feature space."""
    checkpoint_root(spark)
    fraud = serving_rows(read_table(spark, data_dir, "transactions")).where(F.col("is_fraud") == 1)
    return nearest_neighbours(fraud, "txn_id", list(SERVING_FEATURES), 5)


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic fraud rows balancing the classes of the scorable transactions."""
    checkpoint_root(spark)
    rows = serving_rows(read_table(spark, data_dir, "transactions"))
    return smote(rows, list(SERVING_FEATURES), "is_fraud", "txn_id", 5, SEED)
