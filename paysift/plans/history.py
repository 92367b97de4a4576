"""Queries that look at an account's, a ring's or a payment's other rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysift.operators import history as ops
from paysift.sources.tables import read_table


def account_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction, its account's payments in the 1, 24 and 168 hours before."""
    return ops.account_velocity(read_table(spark, data_dir, "transactions"))


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rings of accounts that fraudulent payments connect."""
    return ops.fraud_rings(read_table(spark, data_dir, "transactions"))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transactions with each payment once and its type spelled as scorers expect."""
    return ops.clean_transactions(read_table(spark, data_dir, "transactions"))


# Reference SQL over the stored tables, for checking the queries above.
ACCOUNT_VELOCITY_SQL = """
SELECT txn_id, name_orig, step,
""" + ",\n".join(f"""
       CASE WHEN name_orig IS NOT NULL AND step IS NOT NULL THEN COUNT(*) OVER h{h} END AS tx_count_{h}h,
       CASE WHEN name_orig IS NOT NULL AND step IS NOT NULL THEN COALESCE(SUM(amount) OVER h{h}, 0) END AS amount_{h}h
""" for h in ops.VELOCITY_HOURS) + """
FROM transactions
WINDOW """ + ", ".join(f"h{h} AS (PARTITION BY name_orig ORDER BY step RANGE BETWEEN {h} PRECEDING AND 1 PRECEDING)"
                       for h in ops.VELOCITY_HOURS)

CLEAN_TRANSACTIONS_SQL = """
WITH t AS (
  SELECT * REPLACE (CASE WHEN upper(trim(type, ' ')) IN ('CASH_OUT', 'PAYMENT', 'CASH_IN', 'TRANSFER', 'DEBIT')
                         THEN upper(trim(type, ' ')) ELSE type END AS type)
  FROM transactions
)
SELECT *, COUNT(*) OVER same AS deliveries FROM t
WINDOW same AS (PARTITION BY """ + ", ".join(
    c for c in ops.TRANSACTIONS.fieldNames() if c not in ("txn_id", "ingested_at")) + """)
QUALIFY row_number() OVER (same ORDER BY ingested_at, txn_id) = 1
"""
