from decimal import Decimal as D

import pytest

import feature_reference as reference
from paysift.operators import features as ops
from paysift.plans import features as plans
from paysift import schemas

from oracle import assert_matches


def _tx(spark, rows):
    """Small transactions built for the test, including nulls and exact ties."""
    full = []
    for i, (typ, amount, name, old, new, odest, ndest, fraud) in enumerate(rows, start=1):
        full.append((i, i, typ, None if amount is None else D(amount), name,
                     None if old is None else D(old), None if new is None else D(new), "X",
                     None if odest is None else D(odest), None if ndest is None else D(ndest),
                     fraud, 0, None))
    return spark.createDataFrame(full, schemas.TRANSACTIONS)


HAND_ROWS = [
    ("PAYMENT", "10.00", "C1", "1000.00", "990.00", "0.00", "0.00", 0),
    ("PAYMENT", "10.00", "C1", "990.00", "980.00", "0.00", "0.00", 0),
    ("CASH_OUT", "10.00", "C1", "980.00", "970.00", "0.00", "10.00", 0),
    ("TRANSFER", "970.00", "C1", "970.00", "0.00", "0.00", "0.00", 1),
    ("CASH_OUT", "500.00", "C2", "0.00", "0.00", "10.00", "510.00", 0),
    ("TRANSFER", "75.00", None, "100.00", "25.00", "0.00", "75.00", 0),
    ("TRANSFER", "1.00", "C3", "5.00", "4.00", "75.00", "76.00", 0),
    ("DEBIT", "0.00", "C3", "4.00", "4.00", "0.00", "0.00", 0),
    ("CASH_IN", "0.00", "C3", "4.00", "4.00", "0.00", "0.00", 0),
    ("CASH_OUT", "20.00", "C4", None, None, "510.00", "530.00", 0),
    ("transfer", "5.00", "C4", "5.00", "0.00", "0.00", "5.00", 0),
]


def test_transaction_features_hand_checked(spark):
    out = {r.txn_id: r for r in ops.transaction_features(_tx(spark, HAND_ROWS)).collect()}
    assert sorted(out) == [3, 4, 5, 6, 7, 10]
    r = out[3]
    assert (r.balance_diff_orig, r.balance_diff_dest, r.orig_zero_start, r.orig_zero_end,
            r.is_high_amount, r.account_tx_count, r.account_cashout_count) == (D("10.00"), D("10.00"), 0, 0, 0, 4, 1)
    r = out[4]
    assert (r.orig_zero_end, r.is_high_amount, r.account_tx_count) == (1, 1, 4)
    r = out[5]
    assert (r.orig_zero_start, r.orig_zero_end, r.account_tx_count, r.account_cashout_count) == (1, 1, 1, 1)
    r = out[6]
    assert (r.is_high_amount, r.account_tx_count, r.account_cashout_count) == (0, None, None)
    r = out[7]  # exactly three times the account mean is not high
    assert (r.is_high_amount, r.account_tx_count, r.account_cashout_count) == (0, 3, 0)
    r = out[10]  # null balances give null differences and 0 flags; variant spelling counts in history
    assert (r.balance_diff_orig, r.balance_diff_dest, r.orig_zero_start, r.orig_zero_end,
            r.account_tx_count) == (None, D("20.00"), 0, 0, 2)


def test_account_features_mean_rounds_half_up(spark):
    rows = [("PAYMENT", "0.01", "A", "0", "0", "0", "0", 0)] * 1 + [("PAYMENT", "0.00", "A", "1", "1", "0", "0", 0)] * 7
    out = ops.account_features(_tx(spark, rows)).collect()[0]
    # 0.01 / 8 = 0.00125 exactly, which rounds half up to 0.001250
    assert out.avg_amount == D("0.001250")
    rows = [("PAYMENT", "0.01", "A", "0", "0", "0", "0", 0)] * 2 + [("PAYMENT", "0.00", "A", "1", "1", "0", "0", 0)] * 1
    out = ops.account_features(_tx(spark, rows)).collect()[0]
    assert out.avg_amount == D("0.006667")
    assert out.zero_balance_starts == 2 and out.tx_count == 3


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_features_match_plain_python(spark, request, folder):
    data = request.getfixturevalue(folder)
    payments = [r.asDict() for r in spark.read.parquet(f"{data}/transactions.parquet").collect()]
    accounts = plans.account_features(spark, data).collect()
    assert {r.name_orig: tuple(r) for r in accounts} == reference.account_features(payments)
    found = plans.transaction_features(spark, data).collect()
    # The last eight columns are derived, but for the label at the end.
    assert {r.txn_id: tuple(r)[8:-1] for r in found} == reference.transaction_features(payments)
    assert spark.table("v_account_features").count() == len(accounts) and spark.table("v_features").count() == len(found)


def test_serving_and_cold_start_match_sql(spark, sf001):
    assert_matches(plans.serving_features(spark, sf001), plans.SERVING_FEATURES_SQL, sf001)
    assert_matches(plans.cold_start_features(spark, sf001), plans.COLD_START_FEATURES_SQL, sf001)
