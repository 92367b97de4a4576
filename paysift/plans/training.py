"""Training jobs: candidates, cross-validation, the weekly run with promotion, and the exploratory fits."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.operators import features as feature_ops
from paysift.operators import backtest, registry, tuning
from paysift.operators.evaluation import roc_auc
from paysift.operators import training as ops
from paysift.operators.sampling import stratified_split
from paysift.plans.sampling import write_snapshot
from paysift.schemas import FULL_FEATURES, MODEL_RUNS
from paysift.session import checkpoint_root, work_dir
from paysift.sources.tables import read_or_empty, read_table

SEED = 42
SNAPSHOT_CAP = 200_000


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def safe_name(text: str) -> str:
    """A path-safe form of a run id."""
    return re.sub(r"[^A-Za-z0-9_.=-]", "-", text)


@dataclass
class Workspace:
    """Where one training setup keeps its snapshot, models, registry and promotions."""

    root: str

    @property
    def models(self) -> str:
        return f"{self.root}/models"

    @property
    def model_runs(self) -> str:
        return f"{self.root}/model_runs"

    @property
    def promotions(self) -> str:
        return f"{self.root}/promotions"

    def snapshot(self, run_id: str) -> str:
        return f"{self.root}/snapshots/{safe_name(run_id)}"


@dataclass
class Prepared:
    train: DataFrame
    test: DataFrame
    training_rows: int
    fraud_rate: object


def prepare_run(spark: SparkSession, features: DataFrame, snapshot_path: str, model_features=None,
                cap: int | None = SNAPSHOT_CAP, missing: float | None = None) -> Prepared:
    """Write the snapshot once, then split it 80/20 and build model rows for both parts.

    Rows with a null feature are left out unless ``missing`` gives a value for it.
    """
    checkpoint_root(spark)
    if cap is None:
        features.write.mode("errorifexists").parquet(snapshot_path)
        snapshot = spark.read.parquet(snapshot_path)
        stats = snapshot.agg(F.count(F.lit(1)).alias("training_rows"),
                             F.round(F.avg(F.col("is_fraud").cast("double")), 4).cast("decimal(6,4)")
                             .alias("fraud_rate")).first()
    else:
        snapshot = write_snapshot(features, snapshot_path, cap, SEED)
        stats = spark.read.parquet(f"{snapshot_path}_stats").first()
    split = stratified_split(snapshot, 0.2, SEED).cache()
    feats = model_features or ops.SERVING_FEATURES
    rows = ops.model_rows(split, feats, keep=("part",), missing=missing)
    train = rows.where(F.col("part") == "train").drop("part").cache()
    test = rows.where(F.col("part") == "test").drop("part").cache()
    return Prepared(train, test, stats.training_rows, stats.fraud_rate)


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_ops.transaction_features(read_table(spark, data_dir, "transactions"))


def registry_row(run_id: str, trained: ops.TrainedCandidate, prepared: Prepared, model_version: str,
                 model_path: str) -> tuple:
    m, cv = trained.metrics, trained.cv
    return (run_id, trained.candidate.algorithm, model_version, int(prepared.training_rows), prepared.fraud_rate,
            *[None if m[k] is None else _metric(m[k]) for k in ("roc_auc", "precision_score", "recall_score",
                                                                 "f1_score")],
            *[cv.get(k) for k in ("cv_roc_auc_mean", "cv_roc_auc_std", "cv_f1_mean", "cv_f1_std",
                                  "cv_recall_mean", "cv_recall_std")],
            model_path, _now())


def _metric(value: float) -> Decimal:
    return Decimal(repr(value)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)


def train_and_log(spark: SparkSession, cand: ops.Candidate, prepared: Prepared, ws: Workspace, run_id: str,
                  cv_folds: int = 5, oversampling: ops.Oversampling | None = None) -> tuple:
    """Train one candidate, store its bundle under a run-unique name and append its registry row."""
    trained = ops.train_candidate(cand, prepared.train, prepared.test, SEED, cv_folds, oversampling=oversampling)
    version = registry.model_version(cand.algorithm, run_id)
    path = f"{ws.models}/{safe_name(version)}"
    ops.save_bundle(spark, trained, path)
    row = registry_row(run_id, trained, prepared, version, path)
    spark.createDataFrame([row], MODEL_RUNS).write.mode("append").parquet(ws.model_runs)
    return row, trained


def _candidate_output(row: tuple, threshold: float | None = None) -> dict:
    names = MODEL_RUNS.fieldNames()
    rec = dict(zip(names, row))
    out = {"algorithm": rec["algorithm"], "training_rows": rec["training_rows"], "fraud_rate": rec["fraud_rate"]}
    if threshold is not None:
        out["threshold"] = threshold
    for k in ("roc_auc", "precision_score", "recall_score", "f1_score", "cv_roc_auc_mean", "cv_roc_auc_std",
              "cv_f1_mean", "cv_f1_std", "cv_recall_mean", "cv_recall_std"):
        out[k] = rec[k]
    return out


CANDIDATE_SCHEMA = ("algorithm string, training_rows bigint, fraud_rate decimal(6,4), {threshold}"
                    "roc_auc decimal(6,4), precision_score decimal(6,4), recall_score decimal(6,4), "
                    "f1_score decimal(6,4), cv_roc_auc_mean double, cv_roc_auc_std double, cv_f1_mean double, "
                    "cv_f1_std double, cv_recall_mean double, cv_recall_std double")


def train_single(spark: SparkSession, data_dir: str, cand: ops.Candidate, workspace: str | None = None) -> DataFrame:
    ws = Workspace(workspace or work_dir(spark, "training"))
    run_id = f"manual__{_now().isoformat()}"
    prepared = prepare_run(spark, _features(spark, data_dir), ws.snapshot(run_id))
    row, _ = train_and_log(spark, cand, prepared, ws, run_id)
    out = _candidate_output(row, cand.threshold)
    schema = CANDIDATE_SCHEMA.format(threshold="threshold double, " if cand.threshold is not None else "")
    return spark.createDataFrame([tuple(out.values())], schema)


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression on the oversampled training split, with held-out and cross-validated metrics."""
    return train_single(spark, data_dir, ops.logistic())


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest on the oversampled, class-weighted training split."""
    return train_single(spark, data_dir, ops.forest())


def train_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees with positive-class weighting and the stored threshold."""
    return train_single(spark, data_dir, ops.boosted())


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold stratified cross-validation of all three candidates on the training split."""
    ws = Workspace(work_dir(spark, "cv"))
    prepared = prepare_run(spark, _features(spark, data_dir), ws.snapshot("cv"))
    encoder = ops.fit_encoder(prepared.train)
    train = ops._encoded(encoder, prepared.train).cache()

    oversampling = ops.Oversampling()

    def one(cand):
        return ops.cross_validate(cand, train, 5, SEED, oversampling=oversampling).checkpoint()

    with ThreadPoolExecutor(max_workers=3) as pool:
        parts = list(pool.map(one, [ops.logistic(), ops.forest(), ops.boosted()]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_training(spark: SparkSession, transactions: DataFrame, ws: Workspace, run_id: str | None = None,
                 candidates: list | None = None, cv_folds: int = 5, model_features=None) -> DataFrame:
    """The weekly job: one snapshot, three candidates, registry rows, then the promotion.

    Returns the run's registry rows with ``is_champion``; exactly one is true.
    """
    run_id = run_id or f"manual__{_now().isoformat()}"
    candidates = candidates or [ops.logistic(), ops.forest(), ops.boosted()]
    prepared = prepare_run(spark, feature_ops.transaction_features(transactions), ws.snapshot(run_id),
                           model_features)
    oversampling = ops.Oversampling()
    with ThreadPoolExecutor(max_workers=len(candidates)) as pool:
        list(pool.map(lambda c: train_and_log(spark, c, prepared, ws, run_id, cv_folds, oversampling), candidates))
    runs = read_or_empty(spark, ws.model_runs, "model_runs").where(F.col("run_id") == run_id)
    winner = registry.select_champion(runs).first()
    if winner is not None:
        # Published only now, after every model of the run is stored.
        registry.append_promotion(spark, ws.promotions, run_id, winner.algorithm, winner.trained_at, _now())
    promotions = spark.read.parquet(ws.promotions) if winner is not None else None
    flagged = registry.flag_champion(runs, promotions if promotions is not None else
                                     spark.createDataFrame([], registry.PROMOTIONS))
    return flagged.select(*MODEL_RUNS.fieldNames(), "is_champion").select(
        "run_id", "algorithm", "model_version", "training_rows", "fraud_rate", "roc_auc", "precision_score",
        "recall_score", "f1_score", "cv_roc_auc_mean", "cv_roc_auc_std", "cv_f1_mean", "cv_f1_std",
        "cv_recall_mean", "cv_recall_std", "model_path", "trained_at", "is_champion")


def train_and_promote(spark: SparkSession, data_dir: str, workspace: str | None = None) -> DataFrame:
    """Weekly training: snapshot, three candidates with cross-validation, registry rows and promotion."""
    ws = Workspace(workspace or work_dir(spark, "weekly"))
    return run_training(spark, read_table(spark, data_dir, "transactions"), ws)


def _full_rows(spark: SparkSession, data_dir: str, ws: Workspace) -> Prepared:
    return prepare_run(spark, _features(spark, data_dir), ws.snapshot("full"), FULL_FEATURES, cap=None,
                       missing=ops.MISSING)


def train_boosted_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploratory boosted model on every feature-table row and all thirteen features."""
    ws = Workspace(work_dir(spark, "explore"))
    prepared = _full_rows(spark, data_dir, ws)
    cand = ops.boosted(FULL_FEATURES)
    trained = ops.train_candidate(cand, prepared.train, prepared.test, SEED, cv_folds=0)
    m = trained.metrics
    row = (prepared.train.count(), prepared.test.count(), m["roc_auc"], m["precision_score"], m["recall_score"],
           m["f1_score"])
    return spark.createDataFrame([row], "train_rows bigint, test_rows bigint, roc_auc double, precision double, "
                                        "recall double, f1 double")


def boosting_curve(spark: SparkSession, data_dir: str, every: int = 50, rounds: int = 200) -> DataFrame:
    """Held-out AUC of one boosted model cut to its first 50, 100, 150 and 200 rounds."""
    ws = Workspace(work_dir(spark, "curve"))
    prepared = prepare_run(spark, _features(spark, data_dir), ws.snapshot("curve"))
    encoder = ops.fit_encoder(prepared.train.select("type").unionByName(prepared.test.select("type")))
    assembler, model = ops.fit(ops.boosted(rounds=rounds), ops._encoded(encoder, prepared.train), SEED)
    test = assembler.transform(ops._encoded(encoder, prepared.test)).select("features", F.col("is_fraud").alias("label"))
    return roc_auc(ops.scores_by_round(model, test, every), ["rounds"]).select("rounds", "roc_auc")


def backtest_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """The boosted model week by week: trained on all earlier payments, tested on the next week's."""
    return backtest.backtest_by_week(read_table(spark, data_dir, "transactions"))


def tune_boosted(spark: SparkSession, data_dir: str, workspace: str | None = None, **settings) -> DataFrame:
    """Depth and learning rate of the boosted model, searched on training rows; saves the winner and the search."""
    ws = Workspace(workspace or work_dir(spark, "tuning"))
    prepared = prepare_run(spark, _features(spark, data_dir), ws.snapshot("tuning"), cap=None, missing=ops.MISSING)
    results, winner = tuning.tune_boosted(prepared.train, prepared.test, seed=SEED, **settings)
    if winner is not None:
        ops.save_bundle(spark, winner, f"{ws.models}/tuned")
        results.write.parquet(f"{ws.models}/tuned/search")
    return results
