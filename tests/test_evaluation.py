import pytest
from pyspark.sql import functions as F

from paysift.operators import calibration
from paysift.operators import evaluation as ops
from paysift.plans import evaluation as plans

from oracle import assert_matches, duck

CASES = [
    (plans.roc_auc, plans.ROC_AUC_SQL),
    (plans.classification_metrics, plans.CLASSIFICATION_METRICS_SQL),
    (plans.pr_curve, plans.PR_CURVE_SQL),
    (plans.average_precision, plans.AVERAGE_PRECISION_SQL),
    (plans.best_f1_threshold, plans.BEST_F1_THRESHOLD_SQL),
    (plans.recall_target_threshold, plans.RECALL_TARGET_THRESHOLD_SQL),
    (plans.operating_points, plans.OPERATING_POINTS_SQL),
    (plans.threshold_analysis, plans.THRESHOLD_ANALYSIS_SQL),
    (plans.live_model_performance, plans.LIVE_MODEL_PERFORMANCE_SQL),
    (plans.calibrate_scores, plans.CALIBRATE_SCORES_SQL),
]

SCORES = [0.95, 0.90, 0.80, 0.80, 0.60, 0.50, 0.40, 0.30, 0.20, 0.10]
LABELS = [1, 1, 0, 1, 0, 1, 0, 0, 1, 0]


@pytest.fixture(scope="module")
def fixed(spark):
    rows = [("m", s, l) for s, l in zip(SCORES, LABELS)]
    return spark.createDataFrame(rows, "model_version string, score double, label int")


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_evaluation_matches_sql(spark, sf001, query, sql):
    assert_matches(query(spark, sf001), sql, sf001, tol=1e-9)


def test_fixed_scores(fixed):
    auc = ops.roc_auc(fixed).first()
    assert auc.roc_auc == pytest.approx(0.74)
    m = ops.classification_metrics(fixed).first()
    assert (m.tp, m.fp, m.fn, m.precision, m.recall, m.f1) == (4, 2, 1, 0.6667, 0.8, 0.7273)
    m = ops.classification_metrics(fixed, threshold=0.99).first()
    assert (m.precision, m.recall, m.f1) == (0.0, 0.0, 0.0)
    curve = ops.pr_curve(fixed).collect()
    assert len(curve) == 10
    at80 = [r for r in curve if r.threshold == 0.80][0]
    assert at80.precision == pytest.approx(0.75) and at80.recall == pytest.approx(0.6)
    assert ops.average_precision(fixed).first().average_precision == pytest.approx(0.7944, abs=1e-4)
    assert ops.best_f1_threshold(fixed).first().threshold == 0.5
    rec = ops.recall_target_threshold(fixed).first()
    assert rec.threshold == 0.2 and rec.precision == pytest.approx(0.5556, abs=1e-4)


def test_auc_equals_brute_force_with_many_buckets(spark, sf001):
    """Bucketed running sums give the pairwise-count AUC whatever the bucket count."""
    pairs = ops.scored_pairs(spark.read.parquet(f"{sf001}/predictions.parquet"),
                             spark.read.parquet(f"{sf001}/transactions.parquet"))
    got = {r.model_version: r.roc_auc for r in ops.roc_auc(pairs).collect()}
    con = duck(sf001)
    brute = dict(con.execute("""
        WITH p AS (SELECT pr.model_version, CAST(pr.fraud_probability AS DOUBLE) s, t.is_fraud l
                   FROM predictions pr JOIN transactions t USING (txn_id) WHERE t.is_fraud IN (0, 1))
        SELECT a.model_version, AVG(CASE WHEN a.s > b.s THEN 1.0 WHEN a.s = b.s THEN 0.5 ELSE 0.0 END)
        FROM p a JOIN p b ON a.model_version = b.model_version AND a.l = 1 AND b.l = 0 GROUP BY 1""").fetchall())
    for version, value in brute.items():
        assert got[version] == pytest.approx(value, abs=1e-12)


def test_binned_auc_close_to_exact(spark, sf001):
    exact = {r.model_version: r.roc_auc for r in plans.roc_auc(spark, sf001).collect()}
    binned = plans.roc_auc_binned(spark, sf001).collect()
    assert binned
    for r in binned:
        assert abs(r.roc_auc - exact[r.model_version]) <= 0.005


def test_one_class_has_null_auc(spark):
    df = spark.createDataFrame([("m", 0.3, 1), ("m", 0.4, 1)], "model_version string, score double, label int")
    assert ops.roc_auc(df).first().roc_auc is None
    assert ops.pr_curve(df).where(F.col("threshold").isNull()).count() == 1


def test_calibrated_rates_never_fall_and_keep_the_frauds(spark, fixed):
    found = sorted(calibration.calibrate_scores(fixed).collect(), key=lambda r: r.score)
    assert [round(r.fraud_rate, 4) for r in found] == [0.0, 0.3333, 0.3333, 0.3333, 0.5, 0.5, 0.5, 1.0, 1.0]
    assert sum(r.pairs * r.fraud_rate for r in found) == pytest.approx(5)
    assert calibration.calibrate_scores(fixed.limit(0)).count() == 0
