"""Evaluation queries: each model version's stored scores against the true labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysift.operators import calibration
from paysift.operators import evaluation as ops
from paysift.sources.tables import read_table


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.scored_pairs(read_table(spark, data_dir, "predictions"),
                            read_table(spark, data_dir, "transactions"))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of each model version's stored scores."""
    return ops.roc_auc(_pairs(spark, data_dir)).drop("auc_num", "auc_den")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision, recall, F1 and AUC at the default 0.5 threshold."""
    return ops.classification_metrics(_pairs(spark, data_dir), threshold=0.5)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall curve of each model version."""
    return ops.pr_curve(_pairs(spark, data_dir))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision of each model version."""
    return ops.average_precision(_pairs(spark, data_dir))


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold maximising F1 per model version."""
    return ops.best_f1_threshold(_pairs(spark, data_dir))


def recall_target_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most precise threshold still catching 98% of fraud per model version."""
    return ops.recall_target_threshold(_pairs(spark, data_dir), target=0.98)


def operating_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curve points nearest the default, best-F1 and recall-target thresholds."""
    return ops.operating_points(_pairs(spark, data_dir), default=0.5, target=0.98)


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC from score bins, for very large score sets."""
    return ops.roc_auc_binned(_pairs(spark, data_dir))


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fraud rate behind every score that a model version gave."""
    return calibration.calibrate_scores(_pairs(spark, data_dir))


def live_model_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded production decisions against true labels per version and source."""
    return ops.live_model_performance(read_table(spark, data_dir, "predictions"),
                                      read_table(spark, data_dir, "transactions"))


def threshold_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC, average precision and the two chosen thresholds per model version."""
    return ops.threshold_analysis(_pairs(spark, data_dir), target=0.98)


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily distance of each model version's scores from all it gave before."""
    return ops.score_drift(read_table(spark, data_dir, "predictions"))


# Reference SQL over the stored tables, for checking the queries above.
_SCORE_COUNTS = """
WITH pairs AS (
  SELECT p.model_version, CAST(p.fraud_probability AS DOUBLE) AS score, t.is_fraud AS label
  FROM predictions p JOIN transactions t ON p.txn_id = t.txn_id
  WHERE t.is_fraud IN (0, 1)
), c AS (
  SELECT model_version, score, SUM(label) AS pos, SUM(1 - label) AS neg FROM pairs GROUP BY 1, 2
), curve AS (
  SELECT c.model_version, c.score AS threshold, c.pos, t.P,
         SUM(c.pos) OVER w AS tp, SUM(c.neg) OVER w AS fp
  FROM c JOIN (SELECT model_version, SUM(pos) AS P FROM c GROUP BY 1 HAVING SUM(pos) > 0) t
       ON c.model_version = t.model_version
  WINDOW w AS (PARTITION BY c.model_version ORDER BY c.score DESC)
), points AS (
  SELECT model_version, threshold, pos, P, tp / (tp + fp) AS precision, tp / P AS recall FROM curve
), pts AS (
  SELECT *, 2 * precision * recall / (precision + recall + 1e-9) AS f1 FROM points
), auc AS (
  SELECT model_version, CAST(SUM(pos + neg) AS BIGINT) AS pairs, CAST(SUM(pos) AS BIGINT) AS positives,
         CAST(SUM(neg) AS BIGINT) AS negatives,
         SUM(pos * (2 * below + neg)) AS num, 2 * SUM(pos) * SUM(neg) AS den
  FROM (SELECT *, COALESCE(SUM(neg) OVER (PARTITION BY model_version ORDER BY score
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM c)
  GROUP BY 1
), best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY f1 DESC, threshold) AS k
                 FROM pts) WHERE k = 1
), rec AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY precision DESC, threshold) AS k
                 FROM pts WHERE recall >= 0.98) WHERE k = 1
)
"""

ROC_AUC_SQL = _SCORE_COUNTS + """
SELECT model_version, pairs, positives, negatives,
       CASE WHEN positives > 0 AND negatives > 0 THEN CAST(num AS DOUBLE) / CAST(den AS DOUBLE) END AS roc_auc
FROM auc
"""

CLASSIFICATION_METRICS_SQL = _SCORE_COUNTS + """, conf AS (
  SELECT model_version,
         COUNT(*) FILTER (score >= 0.5 AND label = 1) AS tp,
         COUNT(*) FILTER (score >= 0.5 AND label = 0) AS fp,
         COUNT(*) FILTER (score < 0.5 AND label = 1) AS fn
  FROM pairs GROUP BY 1
)
SELECT conf.model_version, tp, fp, fn,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE CAST((tp * 20000 + (tp + fp)) // (2 * (tp + fp)) AS DOUBLE) / 10000 END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE CAST((tp * 20000 + (tp + fn)) // (2 * (tp + fn)) AS DOUBLE) / 10000 END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0
            ELSE CAST((2 * tp * 20000 + (2 * tp + fp + fn)) // (2 * (2 * tp + fp + fn)) AS DOUBLE) / 10000 END AS f1,
       CASE WHEN positives > 0 AND negatives > 0
            THEN CAST((CAST(num AS HUGEINT) * 20000 + CAST(den AS HUGEINT)) // (2 * CAST(den AS HUGEINT)) AS DOUBLE) / 10000
       END AS roc_auc
FROM conf JOIN auc ON conf.model_version = auc.model_version
"""

PR_CURVE_SQL = _SCORE_COUNTS + """
SELECT model_version, threshold, precision, recall, f1 FROM pts
UNION ALL
SELECT DISTINCT model_version, CAST(NULL AS DOUBLE), 1.0, 0.0, 0.0 FROM pts
"""

AVERAGE_PRECISION_SQL = _SCORE_COUNTS + """
SELECT model_version, SUM(pos / P * precision) AS average_precision FROM pts GROUP BY 1
"""

BEST_F1_THRESHOLD_SQL = _SCORE_COUNTS + """
SELECT model_version, threshold, precision, recall, f1 FROM best
"""

RECALL_TARGET_THRESHOLD_SQL = _SCORE_COUNTS + """
SELECT model_version, 0.98 AS target, threshold, precision, recall FROM rec
"""

OPERATING_POINTS_SQL = _SCORE_COUNTS + """, targets AS (
  SELECT model_version, 'default' AS target, 0.5 AS target_value FROM best
  UNION ALL SELECT model_version, 'best_f1', threshold FROM best
  UNION ALL SELECT model_version, 'recall_target', threshold FROM rec
)
SELECT model_version, target, target_value, threshold, precision, recall FROM (
  SELECT t.model_version, t.target, t.target_value, p.threshold, p.precision, p.recall,
         row_number() OVER (PARTITION BY t.model_version, t.target
                            ORDER BY abs(p.threshold - t.target_value), p.threshold) AS k
  FROM targets t JOIN pts p ON t.model_version = p.model_version
) WHERE k = 1
"""

THRESHOLD_ANALYSIS_SQL = _SCORE_COUNTS + """
SELECT b.model_version,
       CASE WHEN a.positives > 0 AND a.negatives > 0 THEN CAST(a.num AS DOUBLE) / CAST(a.den AS DOUBLE) END AS roc_auc,
       (SELECT SUM(pos / P * precision) FROM pts WHERE pts.model_version = b.model_version) AS average_precision,
       b.threshold AS f1_threshold, b.f1 AS best_f1,
       r.threshold AS recall_threshold, r.precision AS recall_precision
FROM best b JOIN rec r ON b.model_version = r.model_version JOIN auc a ON a.model_version = b.model_version
"""

LIVE_MODEL_PERFORMANCE_SQL = """
WITH j AS (
  SELECT p.model_version, p.source, p.is_fraud AS decision, t.is_fraud AS label
  FROM predictions p LEFT JOIN (SELECT txn_id, is_fraud FROM transactions WHERE is_fraud IN (0, 1)) t
       ON p.txn_id = t.txn_id
), c AS (
  SELECT model_version, source, COUNT(*) AS scored, COUNT(label) AS labelled,
         COUNT(*) FILTER (decision AND label = 1) AS tp, COUNT(*) FILTER (decision AND label = 0) AS fp,
         COUNT(*) FILTER (NOT decision AND label = 1) AS fn, COUNT(*) FILTER (NOT decision AND label = 0) AS tn
  FROM j GROUP BY 1, 2
)
SELECT model_version, source, scored, labelled, tp, fp, fn, tn,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE CAST((tp * 20000 + (tp + fp)) // (2 * (tp + fp)) AS DOUBLE) / 10000 END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE CAST((tp * 20000 + (tp + fn)) // (2 * (tp + fn)) AS DOUBLE) / 10000 END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0
            ELSE CAST((2 * tp * 20000 + (2 * tp + fp + fn)) // (2 * (2 * tp + fp + fn)) AS DOUBLE) / 10000 END AS f1
FROM c
"""

SCORE_DRIFT_SQL = """
WITH p AS (SELECT model_version, CAST(scored_at AS DATE) AS day, fraud_probability AS v, is_fraud FROM predictions),
days AS (
  SELECT model_version, day, COUNT(*) AS scores, CAST(SUM(v) AS DOUBLE) / COUNT(*) AS mean_score,
         COUNT(*) FILTER (is_fraud) / COUNT(*) AS flagged_rate
  FROM p GROUP BY 1, 2
), apart AS (
  SELECT d.model_version, d.day, x.v,
         COUNT(*) FILTER (p.day = d.day AND p.v <= x.v) / COUNT(*) FILTER (p.day = d.day)
         - COUNT(*) FILTER (p.day < d.day AND p.v <= x.v) / NULLIF(COUNT(*) FILTER (p.day < d.day), 0) AS difference
  FROM days d JOIN (SELECT DISTINCT model_version, v FROM p) x USING (model_version) JOIN p USING (model_version)
  GROUP BY 1, 2, 3
)
SELECT d.*, a.drift
FROM days d JOIN (SELECT model_version, day, MAX(ABS(difference)) AS drift FROM apart GROUP BY 1, 2) a
  USING (model_version, day)
"""

# A rate that never falls is, at each score, the highest over all lower bounds of the
# lowest mean label over all upper bounds.
CALIBRATE_SCORES_SQL = """
WITH counts AS (
  SELECT p.model_version, p.fraud_probability AS score, count(*) AS pairs, sum(t.is_fraud) AS frauds
  FROM predictions p JOIN transactions t USING (txn_id) WHERE t.is_fraud IN (0, 1) GROUP BY ALL
), sums AS (
  SELECT *, sum(pairs) OVER up AS all_pairs, sum(frauds) OVER up AS all_frauds
  FROM counts WINDOW up AS (PARTITION BY model_version ORDER BY score)
), ranges AS (
  SELECT a.model_version, a.score AS low, b.score AS high,
         (b.all_frauds - a.all_frauds + a.frauds) / (b.all_pairs - a.all_pairs + a.pairs) AS rate
  FROM sums a JOIN sums b ON a.model_version = b.model_version AND a.score <= b.score
), lowest AS (
  SELECT model_version, high AS score, min(rate) OVER (PARTITION BY model_version, low ORDER BY high DESC) AS rate
  FROM ranges
)
SELECT model_version, score, any_value(pairs)::BIGINT AS pairs, any_value(frauds)::BIGINT AS frauds,
       max(rate) AS fraud_rate
FROM lowest JOIN counts USING (model_version, score) GROUP BY model_version, score
"""
