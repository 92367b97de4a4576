"""Profiling queries over the stored transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysift.operators import profile as ops
from paysift.sources.tables import read_table


def _tx(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transactions")


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row overview of the loaded transactions."""
    return ops.dataset_summary(_tx(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and percentage share of each label."""
    return ops.class_distribution(_tx(spark, data_dir))


def fraud_rate_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate of each transaction type as written."""
    return ops.fraud_rate_by_type(_tx(spark, data_dir))


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty equal-width amount bins per class."""
    return ops.amount_histogram(_tx(spark, data_dir), bins=50)


def amount_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 0.99 amount quantile per class."""
    return ops.amount_quantile(_tx(spark, data_dir), q=0.99)


def amount_quantile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 0.99 amount quantile per class, for inputs too large to sort."""
    return ops.amount_quantile_approx(_tx(spark, data_dir), q=0.99)


def zero_drain_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each class of scorable transactions that drains the origin."""
    return ops.zero_drain_rate(_tx(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of amount, balances and label."""
    return ops.correlation_matrix(_tx(spark, data_dir))


def class_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legitimate-to-fraud ratio among scorable transactions."""
    return ops.class_ratio(_tx(spark, data_dir))


def class_profile_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type and class: counts, shares, drain rate and amount statistics."""
    return ops.class_profile_by_type(_tx(spark, data_dir))


# Reference SQL over the stored tables, for checking the queries above.
DATASET_SUMMARY_SQL = """
SELECT COUNT(*) AS row_count, 13 AS column_count,
       CAST(SUM(CASE WHEN is_fraud = 1 THEN 1 ELSE 0 END) AS BIGINT) AS fraud_count,
       CAST(SUM(CASE WHEN is_fraud = 0 THEN 1 ELSE 0 END) AS BIGINT) AS legit_count,
       AVG(CAST(is_fraud AS DOUBLE)) AS fraud_rate
FROM transactions
"""

CLASS_DISTRIBUTION_SQL = """
SELECT is_fraud, COUNT(*) AS row_count,
       COUNT(*) * 100.0 / SUM(COUNT(*)) OVER () AS percent
FROM transactions GROUP BY is_fraud
"""

FRAUD_RATE_BY_TYPE_SQL = """
SELECT type, row_count, fraud_rate, CAST(RANK() OVER (ORDER BY fraud_rate DESC) AS INTEGER) AS type_rank
FROM (SELECT type, COUNT(*) AS row_count, AVG(CAST(is_fraud AS DOUBLE)) AS fraud_rate
      FROM transactions WHERE type IS NOT NULL GROUP BY type)
"""

AMOUNT_HISTOGRAM_SQL = """
WITH r AS (
  SELECT is_fraud,
         CASE WHEN MIN(amount) = MAX(amount) THEN MIN(amount) - 0.5 ELSE MIN(amount) END AS lo,
         CASE WHEN MIN(amount) = MAX(amount) THEN MAX(amount) + 0.5 ELSE MAX(amount) END AS hi
  FROM transactions GROUP BY is_fraud
), c AS (
  SELECT t.is_fraud,
         CAST(LEAST(CAST((t.amount - r.lo) * 100 AS HUGEINT) * 50 // CAST((r.hi - r.lo) * 100 AS HUGEINT) + 1, 50)
              AS INTEGER) AS bin,
         COUNT(*) AS row_count
  FROM transactions t JOIN r ON t.is_fraud IS NOT DISTINCT FROM r.is_fraud
  GROUP BY 1, 2
), g AS (
  SELECT r.is_fraud, CAST(b.bin AS INTEGER) AS bin,
         CAST(r.lo AS DOUBLE) + (b.bin - 1) * ((CAST(r.hi AS DOUBLE) - CAST(r.lo AS DOUBLE)) / 50) AS low,
         CAST(r.lo AS DOUBLE) + b.bin * ((CAST(r.hi AS DOUBLE) - CAST(r.lo AS DOUBLE)) / 50) AS high
  FROM r, (SELECT UNNEST(range(1, 51)) AS bin) b
)
SELECT g.is_fraud, g.bin, g.low, g.high, COALESCE(c.row_count, 0) AS row_count
FROM g LEFT JOIN c ON g.is_fraud IS NOT DISTINCT FROM c.is_fraud AND g.bin = c.bin
"""

AMOUNT_QUANTILE_SQL = """
SELECT is_fraud, 0.99 AS q, quantile_cont(CAST(amount AS DOUBLE), 0.99) AS value
FROM transactions GROUP BY is_fraud
"""

ZERO_DRAIN_RATE_SQL = """
SELECT is_fraud, COUNT(*) AS row_count,
       CAST(SUM(CASE WHEN new_balance_orig = 0 THEN 1 ELSE 0 END) AS BIGINT) AS drained,
       SUM(CASE WHEN new_balance_orig = 0 THEN 1 ELSE 0 END) / COUNT(*) AS rate
FROM transactions WHERE type IN ('TRANSFER', 'CASH_OUT') GROUP BY is_fraud
"""

CORRELATION_MATRIX_SQL = """
WITH t AS (
  SELECT CAST(amount AS DOUBLE) AS amount, CAST(old_balance_orig AS DOUBLE) AS old_balance_orig,
         CAST(new_balance_orig AS DOUBLE) AS new_balance_orig, CAST(old_balance_dest AS DOUBLE) AS old_balance_dest,
         CAST(new_balance_dest AS DOUBLE) AS new_balance_dest, CAST(is_fraud AS DOUBLE) AS is_fraud
  FROM transactions
), long AS (
  UNPIVOT (SELECT row_number() OVER () AS rid, * FROM t)
  ON amount, old_balance_orig, new_balance_orig, old_balance_dest, new_balance_dest, is_fraud
  INTO NAME col VALUE v
), pairs AS (
  SELECT x.col AS a, y.col AS b, x.v AS xv, y.v AS yv
  FROM long x JOIN long y ON x.rid = y.rid
)
SELECT a, b,
       CASE WHEN regr_count(yv, xv) >= 2 AND regr_sxx(yv, xv) > 0 AND regr_syy(yv, xv) > 0
            THEN CASE WHEN a = b THEN 1.0 ELSE corr(yv, xv) END END AS r,
       CAST(regr_count(yv, xv) AS BIGINT) AS pairs
FROM pairs GROUP BY a, b
"""

CLASS_RATIO_SQL = """
SELECT CAST(SUM(CASE WHEN is_fraud = 0 THEN 1 ELSE 0 END) AS BIGINT) AS legit,
       CAST(SUM(CASE WHEN is_fraud = 1 THEN 1 ELSE 0 END) AS BIGINT) AS fraud,
       CASE WHEN SUM(CASE WHEN is_fraud = 1 THEN 1 ELSE 0 END) > 0
            THEN SUM(CASE WHEN is_fraud = 0 THEN 1 ELSE 0 END) / SUM(CASE WHEN is_fraud = 1 THEN 1 ELSE 0 END)
       END AS ratio
FROM transactions WHERE type IN ('TRANSFER', 'CASH_OUT')
"""

CLASS_PROFILE_BY_TYPE_SQL = """
SELECT type, is_fraud, COUNT(*) AS row_count,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY type) AS type_share,
       SUM(CASE WHEN new_balance_orig = 0 THEN 1 ELSE 0 END) / COUNT(*) AS drain_rate,
       CAST(SUM(amount) AS DOUBLE) / COUNT(amount) AS mean_amount,
       quantile_cont(CAST(amount AS DOUBLE), 0.99) AS p99_amount,
       MAX(amount) AS max_amount
FROM transactions WHERE type IS NOT NULL GROUP BY type, is_fraud
"""
