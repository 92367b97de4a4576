from decimal import Decimal as D

import duckdb
import pytest
from pyspark.sql import functions as F

from paysift.operators import profile as ops
from paysift.plans import profile as plans

from oracle import assert_matches, duck

CASES = [
    (plans.dataset_summary, plans.DATASET_SUMMARY_SQL),
    (plans.class_distribution, plans.CLASS_DISTRIBUTION_SQL),
    (plans.fraud_rate_by_type, plans.FRAUD_RATE_BY_TYPE_SQL),
    (plans.amount_histogram, plans.AMOUNT_HISTOGRAM_SQL),
    (plans.amount_quantile, plans.AMOUNT_QUANTILE_SQL),
    (plans.zero_drain_rate, plans.ZERO_DRAIN_RATE_SQL),
    (plans.correlation_matrix, plans.CORRELATION_MATRIX_SQL),
    (plans.class_ratio, plans.CLASS_RATIO_SQL),
    (plans.class_profile_by_type, plans.CLASS_PROFILE_BY_TYPE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_profile_matches_sql(spark, sf001, query, sql):
    assert_matches(query(spark, sf001), sql, sf001, tol=1e-9)


@pytest.mark.parametrize("query,sql", CASES[3:5], ids=["histogram_odd", "quantile_odd"])
def test_profile_on_odd_rows(spark, odd, query, sql):
    assert_matches(query(spark, odd), sql, odd, tol=1e-9)


def test_histogram_counts_sum_to_class_rows(spark, sf001):
    hist = plans.amount_histogram(spark, sf001)
    per_class = {r.is_fraud: r.n for r in hist.groupBy("is_fraud").agg(F.sum("row_count").alias("n")).collect()}
    con = duck(sf001)
    expected = dict(con.execute("SELECT is_fraud, COUNT(*) FROM transactions GROUP BY 1").fetchall())
    assert per_class == expected
    assert hist.count() == 50 * len(expected)


def test_histogram_constant_class(spark):
    rows = [(1, D("5.00")), (1, D("5.00")), (0, D("1.00")), (0, D("3.00"))]
    hist = ops.amount_histogram(spark.createDataFrame(rows, "is_fraud int, amount decimal(18,2)"), bins=4)
    got = {(r.is_fraud, r.bin): (r.low, r.high, r.row_count) for r in hist.collect()}
    assert got[(1, 1)] == (4.5, 4.75, 0) and got[(1, 3)][2] == 2
    assert got[(0, 1)][2] == 1 and got[(0, 4)][2] == 1  # the maximum lands in the last bin


def test_exact_quantile_small(spark):
    df = spark.createDataFrame([(1, float(v)) for v in [1, 2, 3, 4, 10]] + [(2, 7.0)], "g int, v double")
    got = {r.g: r.value for r in ops.exact_quantile(df, ["g"], "v", 0.9).collect()}
    assert got[1] == pytest.approx(4 + 0.6 * 6) and got[2] == 7.0


def test_approx_quantile_rank_error(spark, sf001):
    got = plans.amount_quantile_approx(spark, sf001).collect()
    con = duck(sf001)
    for r in got:
        n, below, at_or_below = con.execute(
            "SELECT COUNT(*), COUNT(*) FILTER (amount < ?), COUNT(*) FILTER (amount <= ?) FROM transactions "
            "WHERE is_fraud = ?", [r.value, r.value, r.is_fraud]).fetchone()
        assert below <= 0.99 * n + 0.001 * n
        assert at_or_below >= 0.99 * n - 0.001 * n


def test_correlation_is_symmetric(spark, sf001):
    rows = {(r.a, r.b): r.r for r in plans.correlation_matrix(spark, sf001).collect()}
    assert len(rows) == 36
    for (a, b), r in rows.items():
        assert rows[(b, a)] == r
    assert rows[("amount", "amount")] == 1.0
