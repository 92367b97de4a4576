"""Training and evaluation of the three candidate classifiers.

Inputs are feature-table rows (``transaction_features`` columns). The
transaction type is encoded by a fitted ``StringIndexer`` whose codes follow
the sorted names, and the saved model is a ``PipelineModel`` of that
encoder, the feature assembler and the classifier, so scoring needs only
raw transaction columns plus the derived balance features.

Oversampling (SMOTE) runs on training rows only, inside each
cross-validation training fold as well, never on held-out rows. Boosted models
are fitted together, level by level; other fold fits run concurrently from
driver threads. Each fit is itself a distributed job.
"""

from __future__ import annotations

import datetime as dt
import math
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce
from threading import Lock

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions import features as fx
from paysift.functions.joins import join_small
from paysift.functions.metrics import rounded_ratio
from paysift.operators import boosted_trees, boosting, evaluation
from paysift.operators.sampling import stratified_folds
from paysift.operators.smote import smote
from paysift.schemas import SERVING_FEATURES
from paysift.session import checkpoint_root

LABEL = "is_fraud"
# Memory per task for a forest's split statistics. A hundred trees of depth
# ten have tens of thousands of open nodes at the deep levels, and each task
# holds statistics for as many of them as fit here; concurrent fold fits
# multiply it. A smaller budget only adds passes; the trees are the same.
FOREST_SPLIT_MEMORY_MB = 64
# Fold models fitted at the same time during cross-validation.
FOLD_PARALLELISM = 3

# Models whose input is binned, or whose test rows are scored, at the same time: short jobs that hold little.
SHORT_JOBS = 8

# Bytes of model input per partition. An estimator runs thousands of short jobs
# over its input, so small inputs are fastest in one partition.
INPUT_PARTITION_BYTES = 32 << 20
# A forest runs few jobs instead, which take every row through all trees: so many of its rows keep a task busy.
FOREST_PARTITION_ROWS = 50_000

# Stands for a missing number in trees, which only compare: it lies below every amount.
MISSING = -1e18

# Boosted-model decision threshold stored with the model.
BOOSTED_THRESHOLD = 0.6484


@dataclass
class Candidate:
    """One algorithm and its settings."""

    algorithm: str
    features: tuple = SERVING_FEATURES
    oversample: bool = False
    balanced_weights: bool = False
    positive_weight: bool = False
    # Fit rows that fall into the same bins as one, together with other models; else Spark's own estimator fits each row.
    group_rows: bool = False
    threshold: float | None = None
    params: dict = field(default_factory=dict)

    def estimator(self, n_rows: int, weight_col: str | None):
        if self.algorithm == "logreg":
            # L2 with C = 1 on unscaled inputs: C = 1 / (regParam x rows).
            est = LogisticRegression(maxIter=self.params.get("max_iter", 1000), regParam=1.0 / max(n_rows, 1),
                                     elasticNetParam=0.0, standardization=False)
        elif self.algorithm == "random_forest":
            est = RandomForestClassifier(numTrees=self.params.get("trees", 100),
                                         maxDepth=self.params.get("depth", 10),
                                         featureSubsetStrategy="sqrt", seed=self.params.get("seed", 42),
                                         maxBins=self.params.get("bins", 64),
                                         # Each pass reads where a row is in every tree instead of following it down.
                                         cacheNodeIds=True,
                                         maxMemoryInMB=self.params.get("split_memory_mb", FOREST_SPLIT_MEMORY_MB))
        elif self.algorithm == "xgboost":
            est = GBTClassifier(maxIter=self.params.get("rounds", 200), maxDepth=self.params.get("depth", 6),
                                stepSize=self.params.get("rate", 0.1), seed=self.params.get("seed", 42),
                                maxBins=self.params.get("bins", 64))
        else:
            raise ValueError(f"unknown algorithm {self.algorithm}")
        est = est.setFeaturesCol("features").setLabelCol("label")
        if weight_col:
            est = est.setWeightCol(weight_col)
        return est


def logistic(**params) -> Candidate:
    return Candidate("logreg", oversample=True, params=params)


def forest(**params) -> Candidate:
    return Candidate("random_forest", oversample=True, balanced_weights=True, params=params)


def boosted(features=SERVING_FEATURES, **params) -> Candidate:
    return Candidate("xgboost", features=tuple(features), positive_weight=True, group_rows=True,
                     threshold=BOOSTED_THRESHOLD, params=params)


def model_rows(rows: DataFrame, features, keep=(), missing: float | None = None) -> DataFrame:
    """Numeric model inputs (as doubles) with ``type``, label and id.

    ``type_code`` is left to the fitted encoder; ``keep`` names extra columns to
    carry. A null becomes ``missing``; without it, incomplete rows are dropped.
    """
    numeric = [c for c in features if c != "type_code"]
    cols = [F.coalesce(F.col(c).cast("double"), F.lit(missing).cast("double")).alias(c) for c in numeric]
    out = rows.select("txn_id", "type", *cols, F.col(LABEL).cast("int").alias(LABEL), *keep)
    return out.where(fx.all_not_null(["type", *numeric]) & F.col(LABEL).isin(0, 1)
                     & F.col("type").isin("TRANSFER", "CASH_OUT"))


def fit_encoder(rows: DataFrame):
    """Type codes in ascending order of the names; an unseen type is an error."""
    return StringIndexer(inputCol="type", outputCol="type_code", stringOrderType="alphabetAsc",
                         handleInvalid="error").fit(rows)


def _encoded(encoder, rows: DataFrame) -> DataFrame:
    return encoder.transform(rows).withColumn("type_code", F.col("type_code").cast("double"))


def _with_weights(cand: Candidate, rows: DataFrame) -> tuple[DataFrame, str | None]:
    if cand.balanced_weights:
        counts = rows.groupBy(LABEL).count()
        n = rows.count()
        k = counts.count()
        w = counts.select(LABEL, (F.lit(float(n)) / (F.lit(k) * F.col("count"))).alias("weight"))
        return join_small(rows, w, [LABEL]), "weight"
    if cand.positive_weight:
        legit, fraud = rows.agg(F.count_if(F.col(LABEL) == 0), F.count_if(F.col(LABEL) == 1)).first()
        ratio = legit / fraud if fraud else 1.0
        return rows.withColumn("weight", F.when(F.col(LABEL) == 1, F.lit(ratio)).otherwise(F.lit(1.0))), "weight"
    return rows, None


class Oversampling:
    """Synthetic rows that candidates trained on the same rows share, so neighbours are searched once for each part."""

    def __init__(self):
        self._made: dict[tuple, Future] = {}
        self._lock = Lock()

    def rows(self, part, data: DataFrame, features: list[str], seed: int) -> DataFrame:
        """The synthetic rows of one part of the training rows, made by whoever asks first."""
        key = (part, seed, *features)
        with self._lock:
            first = key not in self._made
            made = self._made.setdefault(key, Future())
        if first:
            try:
                made.set_result(smote(data, features, LABEL, "txn_id", 5, seed).checkpoint())
            except BaseException as error:
                made.set_exception(error)
        return made.result()


def input_partitions(n_rows: int, n_features: int) -> int:
    """Partitions that hold a model's input in ``INPUT_PARTITION_BYTES`` each."""
    return max(math.ceil(n_rows * n_features * 8 / INPUT_PARTITION_BYTES), 1)


def _weighted_rows(cand: Candidate, train: DataFrame, seed: int, oversampling: Oversampling | None, part):
    """The rows that a candidate is fitted on, with synthetic ones if it takes them, and the name of their weight."""
    feats = list(cand.features)
    data = train.select("txn_id", *feats, LABEL)
    if cand.oversample:
        synth = (oversampling or Oversampling()).rows(part, data, feats, seed)
        data = data.unionByName(synth.select(F.col("parent_txn_id").alias("txn_id"), *feats, LABEL))
    return _with_weights(cand, data)


def fit(cand: Candidate, train: DataFrame, seed: int = 42, oversampling: Oversampling | None = None, part=None):
    """Fit one candidate on encoded training rows; oversampling applies to these rows only.

    ``oversampling`` is shared with other candidates that are fitted on the same ``part``.
    """
    if cand.group_rows:
        return fit_together([(cand, train)], seed)[0]
    data, weight_col = _weighted_rows(cand, train, seed, oversampling, part)
    assembler = VectorAssembler(inputCols=list(cand.features), outputCol="features")
    # The oversampled rows carry the whole neighbour search in their plan;
    # a checkpoint in the shared checkpoint folder cuts it, so each of the
    # estimator's passes reads stored rows and its plans stay small.
    checkpoint_root(train.sparkSession)
    assembled = assembler.transform(data).withColumn("label", F.col(LABEL).cast("double")).checkpoint()
    n_rows = assembled.count()
    if cand.algorithm == "random_forest" and n_rows > FOREST_PARTITION_ROWS:
        assembled = assembled.repartition(math.ceil(n_rows / FOREST_PARTITION_ROWS))
    else:
        assembled = assembled.coalesce(input_partitions(n_rows, len(cand.features)))
    return assembler, cand.estimator(n_rows, weight_col).fit(assembled)


def fit_together(parts: list[tuple[Candidate, DataFrame]], seed: int = 42) -> list[tuple]:
    """Fit boosted candidates, each on its own encoded training rows, in the same passes."""
    def prepare(part: tuple) -> tuple:
        cand, train = part
        checkpoint_root(train.sparkSession)
        data, weight_col = _weighted_rows(cand, train, seed, None, None)
        bins = boosting.fit_bins(data, list(cand.features), weight_col, cand.params.get("bins", 64), seed)
        names = bins.getOutputCols()
        groups = boosting.grouped(data, bins, LABEL, weight_col).checkpoint()
        stages = PipelineModel(stages=[bins, VectorAssembler(inputCols=names, outputCol="features")])
        # Values that are no numbers have a bin of their own after the others.
        n_bins = max(len(s) for s in bins.getSplitsArray())
        return stages, boosted_trees.Boosting(groups, names, n_bins, LABEL, weight_col, "n", cand.estimator(0, weight_col))

    with ThreadPoolExecutor(max_workers=SHORT_JOBS) as pool:
        stages, models = zip(*pool.map(prepare, parts), strict=True)
    return list(zip(stages, boosted_trees.fit(list(models)), strict=True))


def positive_score(scored: DataFrame) -> DataFrame:
    return scored.withColumn("score", vector_to_array("probability")[1])


def scores_by_round(model: GBTClassificationModel, rows: DataFrame, every: int) -> DataFrame:
    """``rows`` scored by the first ``every`` trees of a boosted model, the first 2 x ``every`` and so on.

    Adds ``rounds`` and ``score``; the last scores are those of the whole model.
    """
    trees, weights = model.trees, model.treeWeights
    rows, scored = rows.withColumn("_margin", F.lit(0.0)), []
    for start in range(0, len(trees), every):
        end = min(start + every, len(trees))
        names = [f"_tree{i}" for i in range(start, end)]
        for name, tree in zip(names, trees[start:end], strict=True):
            rows = tree.setPredictionCol(name).transform(rows)
        margin = sum((F.col(n) * w for n, w in zip(names, weights[start:end], strict=True)), F.col("_margin"))
        rows = rows.withColumn("_margin", margin).drop(*names).checkpoint()
        scored.append(rows.withColumn("rounds", F.lit(end)).withColumn("score", 1 / (1 + F.exp(-2 * F.col("_margin")))))
    return reduce(DataFrame.unionByName, scored).drop("_margin")


def pipeline(encoder, assembler, model) -> PipelineModel:
    return PipelineModel(stages=[encoder, assembler, model])


def held_out_metrics(scores: DataFrame, group: list[str]) -> DataFrame:
    """AUC, precision, recall and F1 at 0.5, 4 places, per group."""
    return evaluation.classification_metrics(scores.select(*group, "score", F.col(LABEL).alias("label")),
                                             0.5, group)


def cross_validate(cand: Candidate, train: DataFrame, k: int = 5, seed: int = 42,
                   parallelism: int = FOLD_PARALLELISM, oversampling: Oversampling | None = None) -> DataFrame:
    """Per-fold held-out AUC, F1 and recall at 0.5 plus a summary row (fold null) with population std."""
    checkpoint_root(train.sparkSession)
    folds = stratified_folds(train, k, seed).checkpoint()

    together = fit_together([(cand, folds.where(F.col("fold") != f)) for f in range(k)], seed) if cand.group_rows else None

    def one(f: int) -> DataFrame:
        assembler, model = together[f] if together else fit(cand, folds.where(F.col("fold") != f), seed, oversampling, f)
        held = folds.where(F.col("fold") == f)
        scored = positive_score(model.transform(assembler.transform(held)))
        return scored.select("fold", "score", LABEL).checkpoint()

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        parts = list(pool.map(one, range(k)))
    scores = parts[0]
    for p in parts[1:]:
        scores = scores.unionByName(p)
    pairs = scores.select("fold", "score", F.col(LABEL).alias("label"))
    auc = evaluation.roc_auc(pairs, ["fold"]).select("fold", "roc_auc")
    conf = pairs.groupBy("fold").agg(
        F.count_if((F.col("score") >= 0.5) & (F.col("label") == 1)).alias("tp"),
        F.count_if((F.col("score") >= 0.5) & (F.col("label") == 0)).alias("fp"),
        F.count_if((F.col("score") < 0.5) & (F.col("label") == 1)).alias("fn"))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    per_fold = join_small(conf, auc, ["fold"]).select(
        F.lit(cand.algorithm).alias("algorithm"), F.col("fold").cast("int").alias("fold"),
        F.round("roc_auc", 4).alias("roc_auc"),
        rounded_ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
        rounded_ratio(tp, tp + fn).alias("recall"),
        F.lit(None).cast("double").alias("roc_auc_std"), F.lit(None).cast("double").alias("f1_std"),
        F.lit(None).cast("double").alias("recall_std")).cache()
    summary = per_fold.groupBy("algorithm").agg(
        F.lit(None).cast("int").alias("fold"),
        *[F.round(F.avg(m), 4).alias(m) for m in ("roc_auc", "f1", "recall")],
        *[F.round(F.stddev_pop(m), 4).alias(f"{m}_std") for m in ("roc_auc", "f1", "recall")])
    return per_fold.unionByName(summary)


@dataclass
class TrainedCandidate:
    candidate: Candidate
    model: PipelineModel
    metrics: dict
    cv: dict


def train_candidate(cand: Candidate, train: DataFrame, test: DataFrame, seed: int = 42, cv_folds: int = 5,
                    parallelism: int = FOLD_PARALLELISM, oversampling: Oversampling | None = None) -> TrainedCandidate:
    """Encode, fit on the training split, measure on the test split and cross-validate.

    Type codes cover both splits, so a type that only the test split holds is no error.
    """
    encoder, enc_train, enc_test = _encoded_splits(train, test)

    def final():
        return fit(cand, enc_train, seed, oversampling)

    def folds():
        return cross_validate(cand, enc_train, cv_folds, seed, parallelism, oversampling).collect() if cv_folds else []

    with ThreadPoolExecutor(max_workers=2) as pool:
        fitted, cv_rows = pool.submit(final), pool.submit(folds)
        fitted, cv_rows = fitted.result(), cv_rows.result()
    return TrainedCandidate(cand, pipeline(encoder, *fitted), _measured([fitted], [enc_test])[0], _summary(cv_rows))


def train_together(parts: list[tuple[Candidate, DataFrame, DataFrame]], seed: int = 42) -> list[TrainedCandidate]:
    """``train_candidate`` without cross-validation for several candidates, each with its own training and test rows.

    Boosted candidates are fitted in the same passes, and all are measured together.
    """
    # Candidates often share their rows, which are then encoded and cached once.
    encoded = {(id(train), id(test)): (train, test) for _, train, test in parts}
    encoded = {key: _encoded_splits(*rows) for key, rows in encoded.items()}
    splits = [encoded[id(train), id(test)] for _, train, test in parts]
    to_fit = [(cand, enc_train) for (cand, *_), (_, enc_train, _) in zip(parts, splits, strict=True)]
    fitted = fit_together(to_fit, seed) if all(c.group_rows for c, _ in to_fit) else [fit(c, rows, seed) for c, rows in to_fit]

    metrics = _measured(fitted, [enc_test for *_, enc_test in splits])
    return [TrainedCandidate(cand, pipeline(encoder, *model), measured, {})
            for (cand, *_), (encoder, *_), model, measured in zip(parts, splits, fitted, metrics, strict=True)]


def _encoded_splits(train: DataFrame, test: DataFrame) -> tuple:
    encoder = fit_encoder(train.select("type").unionByName(test.select("type")))
    return encoder, _encoded(encoder, train).cache(), _encoded(encoder, test).cache()


def _measured(fitted: list[tuple], tests: list[DataFrame]) -> list[dict]:
    """The metrics of each fitted model on its encoded test rows."""
    def score(i: int) -> DataFrame:
        (assembler, model), test = fitted[i], tests[i]
        # Every task unpacks all trees, so there are no more tasks than the rows need.
        rows = assembler.transform(test.coalesce(input_partitions(test.count(), len(test.columns))))
        return positive_score(model.transform(rows)).select(F.lit(i).alias("fitted"), "score", LABEL).checkpoint()

    checkpoint_root(tests[0].sparkSession)
    with ThreadPoolExecutor(max_workers=SHORT_JOBS) as pool:
        scores = reduce(DataFrame.unionByName, pool.map(score, range(len(fitted))))
    rounded = {m.fitted: m for m in held_out_metrics(scores, ["fitted"]).collect()}
    pairs = scores.select("fitted", "score", F.col(LABEL).alias("label"))
    exact = {m.fitted: m.roc_auc for m in evaluation.roc_auc(pairs, ["fitted"]).collect()}
    return [{"roc_auc": m.roc_auc, "precision_score": m.precision, "recall_score": m.recall, "f1_score": m.f1,
             "roc_auc_exact": exact[i]} for i, m in sorted(rounded.items())]


def _summary(cv_rows: list) -> dict:
    """Mean and spread over the folds of a cross-validation, if there was one."""
    summary = next((r for r in cv_rows if r.fold is None), None)
    if summary is None:
        return {}
    return {"cv_roc_auc_mean": summary.roc_auc, "cv_roc_auc_std": summary.roc_auc_std,
            "cv_f1_mean": summary.f1, "cv_f1_std": summary.f1_std,
            "cv_recall_mean": summary.recall, "cv_recall_std": summary.recall_std}


def score_rows(trained: PipelineModel, rows: DataFrame) -> DataFrame:
    """Positive-class scores of a saved pipeline on model rows."""
    return positive_score(trained.transform(rows))


def save_bundle(spark: SparkSession, trained: TrainedCandidate, path: str) -> None:
    """Store the pipeline (encoder, assembler, classifier) and its feature list and threshold."""
    trained.model.write().overwrite().save(f"{path}/model")
    meta = [(trained.candidate.algorithm, list(trained.candidate.features), trained.candidate.threshold,
             dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
    spark.createDataFrame(meta, "algorithm string, features array<string>, threshold double, saved_at timestamp_ntz") \
        .write.mode("overwrite").parquet(f"{path}/meta")


def load_bundle(spark: SparkSession, path: str):
    """The stored pipeline and its metadata row."""
    return PipelineModel.load(f"{path}/model"), spark.read.parquet(f"{path}/meta").first()
