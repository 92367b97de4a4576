import datetime as dt

import pytest

from paysift.operators import skew
from paysift.operators.features import transaction_features
from paysift.plans import requests as plans
from paysift.session import work_dir
from paysift.sources.requests import parse_requests

from oracle import assert_matches


def test_requests_match_sql(spark, sf001):
    assert_matches(plans.validate_scoring_requests(spark, sf001), plans.VALIDATE_SCORING_REQUESTS_SQL, sf001)


def test_requests_on_odd_rows(spark, odd):
    assert_matches(plans.validate_scoring_requests(spark, odd), plans.VALIDATE_SCORING_REQUESTS_SQL, odd)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_skew_matches_sql(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert_matches(plans.serving_skew(spark, data_dir), plans.SERVING_SKEW_SQL, data_dir)


def test_skew_has_a_row_for_every_field_without_requests(spark, sf0001):
    features = transaction_features(spark.read.parquet(f"{sf0001}/transactions.parquet"))
    none = parse_requests(spark.read.parquet(f"{sf0001}/scoring_requests.parquet").limit(0))
    found = skew.serving_skew(none, features).collect()
    assert len(found) == 8 and all(tuple(r)[1:] == (0, 0, 0, 0, None) for r in found)


def test_request_rules(spark):
    t = dt.datetime(2026, 12, 1)
    # Made-up request bodies covering each rule.
    bodies = {
        1: '{"type": "TRANSFER", "amount": 50000.0, "old_balance_orig": 50000.0, "new_balance_orig": 0.0,'
           ' "old_balance_dest": 0.0, "new_balance_dest": 50000.0}',
        2: '{"type": "CASH_OUT", "amount": "12.50", "old_balance_orig": -1, "new_balance_orig": 0,'
           ' "old_balance_dest": 0, "new_balance_dest": 1, "account_tx_count": "7", "account_cashout_count": 7.0,'
           ' "txn_id": 42, "note": "été"}',
        3: '{"type": "transfer", "amount": 1, "old_balance_orig": 1, "new_balance_orig": 1,'
           ' "old_balance_dest": 1, "new_balance_dest": 1}',
        4: '{"type": "TRANSFER", "amount": "abc", "old_balance_orig": 1, "new_balance_orig": 1,'
           ' "old_balance_dest": 1, "new_balance_dest": 1}',
        5: '{"type": "TRANSFER", "amount": 1, "old_balance_orig": 1, "new_balance_orig": 1,'
           ' "old_balance_dest": 1, "new_balance_dest": 1, "account_tx_count": 7.5}',
        6: '{"type": "TRANSFER", "amount": 1, "old_balance_orig": null',
        7: '{"type": "TRANSFER", "amount": 1, "old_balance_orig": null, "new_balance_orig": 1,'
           ' "old_balance_dest": 1, "new_balance_dest": 1}',
        8: '{"type": "ＴＲＡＮＳＦＥＲ", "amount": 1, "old_balance_orig": 1, "new_balance_orig": 1,'
           ' "old_balance_dest": 1, "new_balance_dest": 1}',
        9: '{"type": "TRANSFER", "amount": 1, "old_balance_orig": 1, "new_balance_orig": 1,'
           ' "old_balance_dest": 1, "new_balance_dest": 1, "account_tx_count": "7.0"}',
    }
    rows = [(k, t, v) for k, v in bodies.items()] + [(2, t, bodies[2])]
    df = spark.createDataFrame(rows, "request_id long, received_at timestamp_ntz, body string")
    got = {r.request_id: r for r in parse_requests(df).collect()}
    assert len(got) == 9
    assert got[1].valid and got[1].account_tx_count == 1 and got[1].account_cashout_count == 0
    assert got[2].valid and got[2].amount == 12.5 and got[2].account_tx_count == 7 and got[2].txn_id == 42
    assert got[2].account_cashout_count == 7 and got[2].old_balance_orig == -1.0
    for k in (3, 4, 5, 6, 7, 8, 9):
        assert not got[k].valid and got[k].reason and got[k].amount is None
    assert "not a number" in got[4].reason and "whole" in got[5].reason and "null" in got[7].reason


def test_rejects_written_to_own_table(spark, sf001):
    out = work_dir(spark, "requests-test")
    validated = plans.validate_scoring_requests(spark, sf001, out_dir=out)
    rejected = spark.read.parquet(f"{out}/rejected")
    assert rejected.count() == validated.where("NOT valid").count() > 0
