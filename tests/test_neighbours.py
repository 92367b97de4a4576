import numpy as np
import pytest
from pyspark.sql import functions as F

from paysift.operators import neighbours
from paysift.operators.neighbours import nearest_neighbours
from paysift.operators.smote import smote
from paysift.plans import modeling
from paysift.schemas import SERVING_FEATURES
from paysift.session import checkpoint_root

COLS = list(SERVING_FEATURES)


def brute(points, k):
    ids = np.array([p[0] for p in points])
    x = np.array([p[1:] for p in points], dtype=float)
    out = {}
    for i, pid in enumerate(ids):
        d = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        order = sorted((d[j], ids[j]) for j in range(len(ids)) if j != i)
        out[pid] = [(int(b), float(a)) for a, b in order[:k]]
    return out


def run(spark, points, k=5):
    checkpoint_root(spark)
    df = spark.createDataFrame(points, "txn_id long, " + ", ".join(f"{c} double" for c in COLS))
    got = {}
    for r in nearest_neighbours(df, "txn_id", COLS, k).collect():
        got.setdefault(r.txn_id, []).append((r.rank, r.neighbour_txn_id, r.distance))
    return {pid: [(n, d) for _, n, d in sorted(v)] for pid, v in got.items()}


@pytest.mark.parametrize("cell_points", [neighbours.CELL_POINTS, 8])
def test_matches_brute_force_with_duplicates(spark, monkeypatch, cell_points):
    monkeypatch.setattr(neighbours, "CELL_POINTS", cell_points)
    monkeypatch.setattr(neighbours, "VISITORS", 10 * cell_points)
    rng = np.random.default_rng(3)
    pts = []
    for i in range(300):
        amt = float(np.round(rng.lognormal(7, 2), 2))
        pts.append((i + 1, amt, float(rng.integers(0, 2)), float(np.round(rng.lognormal(8, 2), 2)), amt,
                    float(rng.integers(0, 2))))
    # made-up exact copies and near copies, as re-delivered rows produce
    pts += [(1000 + j, *pts[5][1:]) for j in range(12)]
    pts += [(2000 + j, pts[7][1] + 0.01 * j, *pts[7][2:]) for j in range(8)]
    expected = brute(pts, 5)
    got = run(spark, pts)
    assert set(got) == set(expected)
    for pid, exp in expected.items():
        assert [n for n, _ in got[pid]] == [n for n, _ in exp], pid
        assert [d for _, d in got[pid]] == pytest.approx([d for _, d in exp])


def test_extreme_values_barely_change_the_compared_pairs(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_POINTS", 20)
    rng = np.random.default_rng(9)
    rows = [(i, [float(x) for x in rng.lognormal(7, 1, 2)]) for i in range(2_000)]

    def compared(extra):
        table = spark.createDataFrame([(*x, [i]) for i, x in rows + extra], "a double, b double, ids array<long>")
        placed = neighbours.place_in_cells(table, ["a", "b"])
        sizes = {r.cell: r["count"] for r in placed.groupBy("cell").count().collect()}
        visits = neighbours.cell_visits(neighbours.nearest_in_cell(placed, ["a", "b"], 6), ["a", "b"])
        return sum(n * n for n in sizes.values()) + sum(sizes[r.cell] for r in visits.collect())

    usual = compared([])
    assert usual < 2_000**2 / 10
    assert compared([(9_999, [1e12, 1.0])]) < 1.1 * usual


def test_fewer_points_than_k(spark):
    pts = [(1, 1.0, 0.0, 2.0, 1.0, 1.0), (2, 5.0, 1.0, 2.0, 5.0, 1.0), (3, 1.0, 0.0, 2.0, 1.0, 1.0)]
    got = run(spark, pts)
    assert got[1] == [(3, 0.0), (2, pytest.approx(np.sqrt(33)))]
    assert len(got[2]) == 2


def test_fraud_neighbours_match_brute_force(spark, sf001):
    got = {}
    for r in modeling.minority_nearest_neighbours(spark, sf001).collect():
        got.setdefault(r.txn_id, []).append((r.rank, r.neighbour_txn_id))
    rows = modeling.serving_rows(spark.read.parquet(f"{sf001}/transactions.parquet")).where("is_fraud = 1")
    pts = [(r.txn_id, *[float(r[c]) for c in COLS]) for r in rows.collect()]
    expected = brute(pts, 5)
    assert {p: [n for _, n in sorted(v)] for p, v in got.items()} == {p: [n for n, _ in e] for p, e in expected.items()}


def test_smote_rows_between_parents(spark, sf001):
    rows = modeling.serving_rows(spark.read.parquet(f"{sf001}/transactions.parquet")).cache()
    synth = modeling.smote_oversample(spark, sf001).cache()
    counts = {r.is_fraud: r["count"] for r in rows.groupBy("is_fraud").count().collect()}
    assert synth.count() == counts[0] - counts[1]
    parents = rows.select("txn_id", *[F.col(c).alias(f"p_{c}") for c in COLS])
    nbrs = rows.select(F.col("txn_id").alias("neighbour_txn_id"), *[F.col(c).alias(f"n_{c}") for c in COLS])
    joined = synth.join(parents.withColumnRenamed("txn_id", "parent_txn_id"), "parent_txn_id").join(nbrs, "neighbour_txn_id")
    for c in ("balance_diff_orig", "new_balance_dest", "amount"):
        lo = F.least(f"p_{c}", f"n_{c}")
        hi = F.greatest(f"p_{c}", f"n_{c}")
        assert joined.where((F.col(c) < lo - 1e-6) | (F.col(c) > hi + 1e-6)).count() == 0
    assert synth.where(~F.col("type_code").isin(0, 1) | ~F.col("orig_zero_end").isin(0, 1)).count() == 0
    again = modeling.smote_oversample(spark, sf001)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, synth.collect()))


def test_smote_needs_enough_minority(spark):
    df = spark.createDataFrame([(i, 1.0 * i, 0, 1.0, 1.0, 0, 1 if i < 3 else 0) for i in range(10)],
                               "txn_id long, balance_diff_orig double, orig_zero_end int, new_balance_dest double,"
                               " amount double, type_code int, is_fraud int")
    with pytest.raises(ValueError):
        smote(df, COLS).count()
