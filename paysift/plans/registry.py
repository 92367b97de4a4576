"""Registry and prediction-history queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysift.operators import predictions as pred_ops
from paysift.operators import registry as ops
from paysift.session import work_dir
from paysift.sources.tables import read_table


def select_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training run, the algorithm that wins on held-out AUC."""
    return ops.select_champion(read_table(spark, data_dir, "model_runs"))


def promote_champion(spark: SparkSession, data_dir: str, promotions: str | None = None) -> DataFrame:
    """Record the promotions that are due, then flag the champion that the latest one names."""
    runs = read_table(spark, data_dir, "model_runs")
    recorded = ops.record_promotions(spark, runs, promotions or f"{work_dir(spark, 'registry')}/promotions")
    return ops.promote_champion(runs, recorded)


def current_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model scorers must load."""
    return ops.current_champion(read_table(spark, data_dir, "model_runs"))


def model_version_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version names recovered from model paths, exposing overwritten paths."""
    return ops.model_version_names(read_table(spark, data_dir, "model_runs"))


def prediction_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored predictions as the scoring service's responses."""
    return pred_ops.prediction_responses(read_table(spark, data_dir, "predictions"))


def latest_prediction_per_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most recent score of each transaction."""
    return pred_ops.latest_prediction_per_transaction(read_table(spark, data_dir, "predictions"))


# Reference SQL over the stored tables, for checking the queries above.
_WINNERS = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, algorithm ORDER BY trained_at DESC) AS k
                 FROM model_runs) WHERE k = 1
), winners AS (
  SELECT * EXCLUDE (k2) FROM (
    SELECT * EXCLUDE (k), row_number() OVER (PARTITION BY run_id ORDER BY roc_auc DESC,
           CASE algorithm WHEN 'logreg' THEN 0 WHEN 'random_forest' THEN 1 WHEN 'xgboost' THEN 2 ELSE 3 END) AS k2
    FROM latest WHERE roc_auc IS NOT NULL) WHERE k2 = 1
), champ AS (
  SELECT w.* FROM winners w JOIN (SELECT run_id, MAX(trained_at) AS t FROM model_runs GROUP BY 1) r USING (run_id)
  ORDER BY r.t DESC, w.run_id DESC LIMIT 1
)
"""

SELECT_CHAMPION_SQL = _WINNERS + """
SELECT run_id, algorithm, model_version, model_path, roc_auc, trained_at FROM winners
"""

PROMOTE_CHAMPION_SQL = _WINNERS + """
SELECT m.run_id, m.algorithm, m.trained_at, m.model_version, m.roc_auc,
       COALESCE(m.run_id = c.run_id AND m.algorithm = c.algorithm AND m.trained_at = c.trained_at, FALSE)
         AS is_champion
FROM model_runs m LEFT JOIN champ c ON TRUE
"""

CURRENT_CHAMPION_SQL = _WINNERS + """
SELECT run_id, algorithm, model_version, model_path, roc_auc FROM champ
"""

MODEL_VERSION_NAMES_SQL = """
SELECT model_path, version_from_path, runs, runs > 1 AS overwritten, last_run_id,
       split_part(version_from_path, '_', 1) || '_' || last_run_id AS unique_version
FROM (
  SELECT model_path,
         regexp_replace(regexp_extract(model_path, '([^/]*)$', 1), '\\.pkl$', '') AS version_from_path,
         COUNT(DISTINCT run_id) AS runs,
         arg_max(run_id, (trained_at, run_id)) AS last_run_id
  FROM model_runs GROUP BY model_path
)
"""

PREDICTION_RESPONSES_SQL = """
SELECT prediction_id, txn_id, CAST(fraud_probability AS DOUBLE) AS fraud_probability, is_fraud,
       threshold_used, model_version,
       strftime(scored_at, '%Y-%m-%dT%H:%M:%S') ||
       CASE WHEN epoch_us(scored_at) % 1000000 <> 0 THEN '.' || strftime(scored_at, '%f') ELSE '' END AS scored_at
FROM predictions
"""

LATEST_PREDICTION_PER_TRANSACTION_SQL = """
SELECT txn_id, prediction_id, source, model_version, fraud_probability, is_fraud, scored_at, times_scored
FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY scored_at DESC, prediction_id DESC) AS k,
             COUNT(*) OVER (PARTITION BY txn_id) AS times_scored
      FROM predictions WHERE txn_id IS NOT NULL)
WHERE k = 1
"""
