"""Feature queries over the stored transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysift.operators import features as ops
from paysift.sources.tables import read_table, register_views


def account_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per originating account history features; registered as ``v_account_features``."""
    out = ops.account_features(read_table(spark, data_dir, "transactions"))
    register_views({"v_account_features": out})
    return out


def transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training feature table; registers ``v_account_features`` and ``v_features``."""
    tx = read_table(spark, data_dir, "transactions")
    out = ops.transaction_features(tx)
    register_views({"v_account_features": ops.account_features(tx), "v_features": out})
    return out


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five history-free model inputs of every scorable transaction."""
    return ops.serving_features(read_table(spark, data_dir, "transactions"))


def cold_start_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirteen features with cold-start history, as the variant scorer builds them."""
    return ops.cold_start_features(read_table(spark, data_dir, "transactions"))


# Reference SQL over the stored tables, for checking the queries above.
SERVING_FEATURES_SQL = """
SELECT txn_id,
       CAST(old_balance_orig - new_balance_orig AS DOUBLE) AS balance_diff_orig,
       CASE WHEN new_balance_orig = 0 THEN 1 ELSE 0 END AS orig_zero_end,
       CAST(new_balance_dest AS DOUBLE) AS new_balance_dest,
       CAST(amount AS DOUBLE) AS amount,
       CASE type WHEN 'CASH_OUT' THEN 0 ELSE 1 END AS type_code,
       (old_balance_orig IS NOT NULL AND new_balance_orig IS NOT NULL
        AND new_balance_dest IS NOT NULL) AS complete
FROM transactions WHERE type IN ('TRANSFER', 'CASH_OUT')
"""

COLD_START_FEATURES_SQL = """
SELECT txn_id,
       CASE type WHEN 'CASH_OUT' THEN 0 ELSE 1 END AS type_code,
       CAST(amount AS DOUBLE) AS amount,
       CAST(old_balance_orig AS DOUBLE) AS old_balance_orig,
       CAST(new_balance_orig AS DOUBLE) AS new_balance_orig,
       CAST(old_balance_dest AS DOUBLE) AS old_balance_dest,
       CAST(new_balance_dest AS DOUBLE) AS new_balance_dest,
       CAST(old_balance_orig - new_balance_orig AS DOUBLE) AS balance_diff_orig,
       CAST(new_balance_dest - old_balance_dest AS DOUBLE) AS balance_diff_dest,
       CASE WHEN old_balance_orig = 0 THEN 1 ELSE 0 END AS orig_zero_start,
       CASE WHEN new_balance_orig = 0 THEN 1 ELSE 0 END AS orig_zero_end,
       0 AS is_high_amount, 1 AS account_tx_count, 0 AS account_cashout_count
FROM transactions WHERE type IN ('TRANSFER', 'CASH_OUT')
"""
