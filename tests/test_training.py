"""Training helpers on small made-up feature rows."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from paysift.operators import boosting, training


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows: large amounts are fraud, and every tenth row lacks its amount."""
    n = F.col("id")
    numbers = [F.when(n % 10 != 0, n % 97).cast("double").alias(c) if c == "amount" else (n % (5 + i)).cast("double").alias(c)
               for i, c in enumerate(training.SERVING_FEATURES) if c != "type_code"]
    return spark.range(400).select(n.alias("txn_id"), F.when(n % 3 == 0, "TRANSFER").otherwise("CASH_OUT").alias("type"),
                                   *numbers, (n % 97 > 80).cast("int").alias("is_fraud"))


def test_rows_with_nulls_stay_when_a_value_stands_for_them(rows):
    features = training.SERVING_FEATURES
    assert training.model_rows(rows, features).count() == 360
    kept = training.model_rows(rows, features, missing=training.MISSING)
    assert kept.count() == 400
    assert kept.where(F.col("amount") == training.MISSING).count() == 40


def test_last_round_scores_like_the_whole_model(rows):
    data = training._encoded(training.fit_encoder(rows), training.model_rows(rows, training.SERVING_FEATURES))
    assembler, model = training.fit(training.boosted(rounds=5, depth=2), data)
    vectors = assembler.transform(data)
    by_round = training.scores_by_round(model, vectors.select("txn_id", "features"), 2)
    assert {r.rounds for r in by_round.select("rounds").distinct().collect()} == {2, 4, 5}
    whole = {r.txn_id: r.score for r in training.positive_score(model.transform(vectors)).collect()}
    last = {r.txn_id: r.score for r in by_round.where("rounds = 5").collect()}
    assert last == pytest.approx(whole)


def test_rows_alike_to_the_trees_are_fitted_as_one(rows):
    data = training._encoded(training.fit_encoder(rows), training.model_rows(rows, training.SERVING_FEATURES))
    more = data.unionByName(data.withColumn("txn_id", F.col("txn_id") + 1_000))
    names = list(training.SERVING_FEATURES)
    weighted = more.withColumn("weight", F.when(F.col("is_fraud") == 1, 2.0).otherwise(1.0))
    groups = boosting.grouped(weighted, boosting.fit_bins(weighted, names, "weight", 64, 42), "is_fraud", "weight")
    assert groups.count() <= data.count()
    assert groups.agg(F.sum("weight")).first()[0] == weighted.agg(F.sum("weight")).first()[0]
    candidate, found = training.boosted(rounds=4, depth=3), []
    for one in (candidate, replace(candidate, group_rows=False)):
        prepare, model = training.fit(one, more)
        assert " in {" not in model.toDebugString
        found.append({r.txn_id: r.score for r in training.positive_score(model.transform(prepare.transform(data))).collect()})
    assert found[0] == pytest.approx(found[1], abs=1e-9)


def test_a_type_found_only_in_the_test_split_is_scored(rows):
    train, test = rows.where("type = 'CASH_OUT'"), rows.where("txn_id < 100")
    ready = [training.model_rows(part, training.SERVING_FEATURES) for part in (train, test)]
    trained = training.train_candidate(training.boosted(rounds=3, depth=2), *ready, cv_folds=0)
    assert trained.metrics["roc_auc"] > 0.9


def test_candidates_on_the_same_rows_share_their_encoding(rows, monkeypatch):
    data = training.model_rows(rows, training.SERVING_FEATURES)
    train, test = data.where("txn_id % 4 != 0"), data.where("txn_id % 4 = 0")
    encoders, fit_encoder = [], training.fit_encoder
    monkeypatch.setattr(training, "fit_encoder", lambda rows: encoders.append(1) or fit_encoder(rows))
    candidates = [training.boosted(("amount", "type_code"), rounds=3, depth=2), training.boosted(("type_code",), rounds=2, depth=1)]
    together = training.train_together([(c, train, test) for c in candidates])
    assert len(encoders) == 1
    for candidate, trained in zip(candidates, together, strict=True):
        assert trained.metrics == training.train_candidate(candidate, train, test, cv_folds=0).metrics


def test_a_large_forest_is_fitted_by_several_tasks(rows, monkeypatch):
    data = training._encoded(training.fit_encoder(rows), training.model_rows(rows, training.SERVING_FEATURES))
    tasks = []
    monkeypatch.setattr(training, "FOREST_PARTITION_ROWS", 100)
    monkeypatch.setattr(training.RandomForestClassifier, "fit", lambda self, data: tasks.append(data.rdd.getNumPartitions()))
    training.fit(replace(training.forest(), oversample=False), data)
    assert tasks == [4]


def test_a_forest_remembers_where_rows_are(spark):
    assert training.forest().estimator(1_000, None).getCacheNodeIds()
