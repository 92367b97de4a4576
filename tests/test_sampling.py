import math

import pytest
from pyspark.sql import functions as F

from paysift.operators import features as feature_ops
from paysift.operators import sampling as ops
from paysift.plans import sampling as plans
from paysift.session import work_dir

from oracle import assert_matches


@pytest.fixture(scope="module")
def tx(spark, sf001):
    return spark.read.parquet(f"{sf001}/transactions.parquet")


@pytest.fixture(scope="module")
def feats(tx):
    return feature_ops.transaction_features(tx).cache()


def ids(df):
    return sorted(r.txn_id for r in df.select("txn_id").collect())


def test_sample_exact_and_partition_free(tx):
    a = ids(ops.sample_n(tx, 1000, 7))
    b = ids(ops.sample_n(tx.repartition(13), 1000, 7))
    c = ids(ops.sample_n(tx, 1000, 7, rows_per_bucket=500))
    assert len(a) == 1000 == len(set(a)) and a == b == c
    assert ids(ops.sample_n(tx, 1000, 8)) != a
    assert len(ids(ops.sample_n(tx, 10**9, 7))) == tx.count()


def test_sample_to_ratio(tx):
    out = ops.sample_to_ratio(tx, 5, 42)
    frauds = tx.where("is_fraud = 1").count()
    counts = {r.is_fraud: r["count"] for r in out.groupBy("is_fraud").count().collect()}
    assert counts[1] == frauds and counts[0] == min(5 * frauds, tx.where("is_fraud = 0").count())


def test_sample_per_class_cap(tx):
    out = ops.sample_per_class(tx, cap=300, seed=1)
    counts = {r.is_fraud: r["count"] for r in out.groupBy("is_fraud").count().collect()}
    scorable = tx.where(F.col("type").isin("TRANSFER", "CASH_OUT"))
    sizes = {r.is_fraud: r["count"] for r in scorable.groupBy("is_fraud").count().collect()}
    assert counts == {k: min(300, v) for k, v in sizes.items()}
    assert out.where(~F.col("type").isin("TRANSFER", "CASH_OUT")).count() == 0


def test_limit_batch_deterministic(tx):
    a = ids(ops.limit_batch(tx, n=500))
    assert len(a) == 500 and a == ids(ops.limit_batch(tx.repartition(5), n=500))


def test_split_quotas_largest_remainder():
    assert ops.split_quotas({0: 7, 1: 3}, 0.2) == {0: 6, 1: 2}
    q = ops.split_quotas({0: 9874, 1: 301}, 0.2)
    n = 10175
    assert sum(q.values()) == n - math.ceil(0.2 * n)


def test_stratified_split(feats):
    out = ops.stratified_split(feats, 0.2, 42)
    again = ops.stratified_split(feats.repartition(7), 0.2, 42, rows_per_bucket=300)
    a = {r.txn_id: r.part for r in out.collect()}
    assert a == {r.txn_id: r.part for r in again.collect()}
    counts = {r.is_fraud: r["count"] for r in feats.groupBy("is_fraud").count().collect()}
    train = ops.split_quotas(counts, 0.2)
    got = {r.is_fraud: r["count"] for r in out.where("part = 'train'").groupBy("is_fraud").count().collect()}
    assert got == train


def test_stratified_folds_balanced(feats):
    out = ops.stratified_folds(feats, 5, 42, rows_per_bucket=200)
    sizes = out.groupBy("is_fraud", "fold").count().collect()
    for label in {r.is_fraud for r in sizes}:
        s = [r["count"] for r in sizes if r.is_fraud == label]
        assert len(s) == 5 and max(s) - min(s) <= 1
    same = ops.stratified_folds(feats, 5, 42)
    assert {r.txn_id: r.fold for r in out.collect()} == {r.txn_id: r.fold for r in same.collect()}


def test_snapshot_written_once(spark, feats):
    path = work_dir(spark, "snapshot-test") + "/rows"
    snap = plans.write_snapshot(feats, path, cap=1000)
    frauds = feats.where("is_fraud = 1").count()
    assert snap.count() == frauds + 1000
    stats = spark.read.parquet(f"{path}_stats").first()
    assert stats.training_rows == frauds + 1000
    with pytest.raises(Exception):
        plans.write_snapshot(feats, path, cap=1000)


def test_encoding_and_weights_match_sql(spark, sf001):
    assert_matches(plans.type_encoding(spark, sf001), plans.TYPE_ENCODING_SQL, sf001)
    assert_matches(plans.balanced_class_weights(spark, sf001), plans.BALANCED_CLASS_WEIGHTS_SQL, sf001)
