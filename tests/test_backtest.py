"""The weekly backtest on small made-up transactions."""

from pyspark.sql import functions as F

from paysift.operators.backtest import backtest_by_week
from paysift.operators.training import boosted


def _transactions(spark):
    """Made-up payments over four weeks: in all but the first, drained accounts are fraud."""
    n, step = F.col("id"), (F.col("id") % 672 + 1).cast("int")
    fraud = (n % 5 == 0) & (step > 168)
    return spark.range(2_000).select(
        n.alias("txn_id"), F.when(n % 50 == 49, None).otherwise(step).alias("step"),
        F.when(n % 7 == 6, "PAYMENT").when(n % 2 == 0, "TRANSFER").otherwise("CASH_OUT").alias("type"),
        (n % 90 + 1).cast("decimal(18,2)").alias("amount"), (n % 90 + 1).cast("decimal(18,2)").alias("old_balance_orig"),
        F.when(fraud, 0).when(n % 11 == 1, None).otherwise(n % 90 + 5).cast("decimal(18,2)").alias("new_balance_orig"),
        F.lit(3).cast("decimal(18,2)").alias("new_balance_dest"), fraud.cast("int").alias("is_fraud"))


def test_each_week_is_tested_by_a_model_of_earlier_weeks(spark):
    tx = _transactions(spark)
    model = boosted(rounds=3, depth=2)
    found = {r.week: r for r in backtest_by_week(tx, model).collect()}
    kept = [(r.step + 167) // 168 for r in tx.where("step IS NOT NULL AND type <> 'PAYMENT'").collect()]
    assert {w: (r.train_rows, r.test_rows) for w, r in found.items()} == {
        w: (sum(k < w for k in kept), kept.count(w)) for w in (2, 3, 4)}
    assert found[2].train_fraud == 0 and found[2].test_fraud > 0 and found[2].roc_auc is None and found[2].f1 is None
    assert found[3].roc_auc == found[4].roc_auc == 1.0 and found[4].recall == 1.0
    sooner = {r.week: r for r in backtest_by_week(tx.where("step <= 504"), model).collect()}
    assert sooner == {w: found[w] for w in (2, 3)}
    assert backtest_by_week(tx.limit(0), model).count() == 0
