"""Sampling, splitting and encoding queries over the transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.operators import features as feature_ops
from paysift.operators import sampling as ops
from paysift.session import work_dir
from paysift.sources.tables import read_table

SEED = 42

SNAPSHOT_COLUMNS = ["txn_id", "type", "amount", "old_balance_orig", "new_balance_orig", "old_balance_dest",
                    "new_balance_dest", "balance_diff_orig", "balance_diff_dest", "orig_zero_start",
                    "orig_zero_end", "is_high_amount", "account_tx_count", "account_cashout_count", "is_fraud"]


def _tx(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transactions")


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_ops.transaction_features(_tx(spark, data_dir))


def sample_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-size uniform sample of 100,000 transactions (all of them when fewer)."""
    return ops.sample_n(_tx(spark, data_dir), 100_000, SEED, "profile")


def sample_to_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """All fraud rows plus five uniformly chosen legitimate rows per fraud row."""
    return ops.sample_to_ratio(_tx(spark, data_dir), ratio=5, seed=SEED).select("txn_id", "type", "amount", "is_fraud")


def sample_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 5,000 origin balance pairs per class of scorable transactions."""
    out = ops.sample_per_class(_tx(spark, data_dir), cap=5000, seed=SEED)
    return out.select("txn_id", "is_fraud", "old_balance_orig", "new_balance_orig")


def limit_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """A scoring run capped at 200,000 scorable transactions, no order favoured."""
    return ops.limit_batch(_tx(spark, data_dir), n=200_000).select(
        "txn_id", "type", "amount", "old_balance_orig", "new_balance_orig", "old_balance_dest", "new_balance_dest")


def write_snapshot(features: DataFrame, path: str, cap: int = 200_000, seed: int = SEED) -> DataFrame:
    """Freeze the training sample once; trainers read the written copy.

    Also records the snapshot's row count and fraud rate next to it.
    """
    spark = features.sparkSession
    ops.downsample_majority(features, cap, seed).select(*SNAPSHOT_COLUMNS).write.mode("errorifexists").parquet(path)
    snapshot = spark.read.parquet(path)
    snapshot.agg(F.count(F.lit(1)).alias("training_rows"),
                 F.round(F.avg(F.col("is_fraud").cast("double")), 4).cast("decimal(6,4)").alias("fraud_rate")) \
        .write.mode("errorifexists").parquet(f"{path}_stats")
    return snapshot


def training_snapshot(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The weekly training sample: every fraud row and up to 200,000 legitimate rows, written once."""
    return write_snapshot(_features(spark, data_dir), path or work_dir(spark, "snapshot") + "/rows")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature-table row assigned to train or test, 80/20 with class shares kept."""
    return ops.stratified_split(_features(spark, data_dir), 0.2, SEED).select("txn_id", "is_fraud", "part")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature-table row assigned to one of five class-balanced folds."""
    return ops.stratified_folds(_features(spark, data_dir), 5, SEED).select("txn_id", "is_fraud", "fold")


def type_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction-type code every model uses."""
    return ops.type_encoding(_features(spark, data_dir))


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row weights giving both classes equal total weight."""
    return ops.balanced_class_weights(_features(spark, data_dir)).select("txn_id", "is_fraud", "weight")


# Reference SQL over the stored tables, for checking the queries above.
TYPE_ENCODING_SQL = """
SELECT type, CAST(row_number() OVER (ORDER BY type) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT type FROM transactions WHERE type IN ('TRANSFER', 'CASH_OUT'))
"""

BALANCED_CLASS_WEIGHTS_SQL = """
WITH f AS (SELECT txn_id, is_fraud FROM transactions WHERE type IN ('TRANSFER', 'CASH_OUT')),
c AS (SELECT is_fraud, COUNT(*) AS k FROM f GROUP BY 1)
SELECT f.txn_id, f.is_fraud,
       (SELECT COUNT(*) FROM f) / ((SELECT COUNT(*) FROM c) * c.k) AS weight
FROM f JOIN c ON f.is_fraud IS NOT DISTINCT FROM c.is_fraud
"""
