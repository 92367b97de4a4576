"""Boosted trees of several models at once, on small made-up bins."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from paysift.operators import boosted_trees
from paysift.operators.boosted_trees import Boosting, grow


def _model(spark, rows, depth):
    n = F.col("id")
    bins = spark.range(rows).select((n % 7).cast("double").alias("a"), (n % 11).cast("double").alias("b"),
                                    (n * n % 13 > 6).cast("int").alias("label"), F.lit(1.0).alias("weight"), F.lit(1).alias("n"))
    return Boosting(bins, ["a", "b"], 12, "label", "weight", "n", GBTClassifier(maxIter=4, maxDepth=depth))


def test_more_models_take_no_more_passes(spark, monkeypatch):
    passes, find = [], boosted_trees._find_splits
    monkeypatch.setattr(boosted_trees, "_find_splits", lambda *a: passes.append(1) or find(*a))
    models = [_model(spark, 300, 3), _model(spark, 200, 2)]
    together = grow(models)
    assert len(passes) <= 4 * 3
    for model, trees in zip(models, together, strict=True):
        for one, other in zip(grow([model])[0], trees, strict=True):
            assert np.array_equal(one.feature, other.feature) and np.array_equal(one.value, other.value)


def test_rows_in_several_tasks_give_the_same_trees(spark, monkeypatch):
    model = _model(spark, 300, 3)
    whole = grow([model])[0]
    monkeypatch.setattr(boosted_trees, "BLOCK_ROWS", 50)
    monkeypatch.setattr(boosted_trees, "STORE_ROUNDS", 2)
    for one, other in zip(whole, grow([model])[0], strict=True):
        assert one.value == pytest.approx(other.value) and one.stats[1, 4] == other.stats[1, 4] == 300


def test_models_spread_over_tasks_share_passes(spark, monkeypatch):
    monkeypatch.setattr(boosted_trees, "BLOCK_ROWS", 50)
    passes, find = [], boosted_trees._find_splits
    monkeypatch.setattr(boosted_trees, "_find_splits", lambda *a: passes.append(1) or find(*a))
    grow([_model(spark, 300, 3), _model(spark, 200, 2)])
    assert 0 < len(passes) <= 4 * 3


def test_a_model_in_one_task_needs_no_job_for_each_tree(spark):
    model = _model(spark, 300, 3)
    model.settings.setMaxIter(30)
    spark.sparkContext.setJobGroup("trees in one task", "")
    trees = grow([model])[0]
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("trees in one task")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(trees) == 30 and len(jobs) < 30
