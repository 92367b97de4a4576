"""Account history, fraud rings, cleaning and drift against brute force on rows made up for the tests."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from oracle import assert_matches
from paysift.operators import history as ops
from paysift.operators.evaluation import score_drift
from paysift.plans import evaluation, history
from paysift.schemas import PREDICTIONS, TRANSACTIONS

START = dt.datetime(2026, 11, 1)


def payments(spark, rows):
    """Transactions from dictionaries; what a row leaves out is null."""
    blank = dict.fromkeys(TRANSACTIONS.fieldNames()) | {"amount": Decimal(1), "is_fraud": 0, "ingested_at": START}
    return spark.createDataFrame([tuple((blank | {"txn_id": i} | r).values()) for i, r in enumerate(rows)], TRANSACTIONS)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_queries_match_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_matches(history.account_velocity(spark, data), history.ACCOUNT_VELOCITY_SQL, data)
    assert_matches(history.clean_transactions(spark, data), history.CLEAN_TRANSACTIONS_SQL, data)
    assert_matches(evaluation.score_drift(spark, data), evaluation.SCORE_DRIFT_SQL, data)


def test_velocity_equals_counting_and_ignores_later_rows(spark):
    rng = random.Random(2)
    rows = [{"name_orig": rng.choice(["A", "A", "A", "a", "B", None]), "step": rng.choice([None, *range(1, 400)]),
             "amount": Decimal(rng.randrange(1000)) / 100} for _ in range(600)]
    found = {r.txn_id: r for r in ops.account_velocity(payments(spark, rows)).collect()}
    assert len(found) == len(rows)
    for i, row in enumerate(rows):
        for h in (1, 24, 168):
            own = None
            if row["name_orig"] is not None and row["step"] is not None:
                own = [r["amount"] for r in rows if r["name_orig"] == row["name_orig"] and r["step"] is not None
                       and row["step"] - h <= r["step"] < row["step"]]
            assert (found[i][f"tx_count_{h}h"], found[i][f"amount_{h}h"]) == ((None, None) if own is None else (len(own), sum(own)))
    early = payments(spark, [r for r in rows if r["step"] is None or r["step"] <= 100])
    values = {(r.name_orig, r.step, r.amount_168h) for r in found.values() if r.step and r.step <= 100}
    assert {(r.name_orig, r.step, r.amount_168h) for r in ops.account_velocity(early).collect() if r.step} == values


def rings_by_union_find(rows):
    above = {}

    def top(x):
        while above.setdefault(x, x) != x:
            x = above[x]
        return x

    fraud = [r for r in rows if r["is_fraud"] and (r["name_orig"] or r["name_dest"]) is not None]
    for r in fraud:
        a, b = (top(r[k] if r[k] is not None else r[o]) for k, o in (("name_orig", "name_dest"), ("name_dest", "name_orig")))
        above[max(a, b, key=str.encode)] = min(a, b, key=str.encode)
    rings = {}
    for name in above:
        rings.setdefault(top(name), [set(), 0, Decimal(0)])[0].add(name)
    for r in fraud:
        ring = rings[top(r["name_orig"] if r["name_orig"] is not None else r["name_dest"])]
        ring[1], ring[2] = ring[1] + 1, ring[2] + r["amount"]
    return {name: (ring, len(names), paid, amount) for ring, (names, paid, amount) in rings.items() for name in names}


def test_rings_of_long_chains_and_busy_merchants(spark):
    rng = random.Random(5)
    rows = [{"name_orig": f"chain{i:03}", "name_dest": f"chain{i + 1:03}"} for i in range(300)]
    rows += [{"name_orig": f"C{i}", "name_dest": "M1"} for i in range(400)]
    rows += [{"name_orig": rng.choice("abcdé\U0001f600￮") * 2 + str(rng.randrange(40)), "name_dest": f"x{rng.randrange(40)}"} for _ in range(60)]
    rows += [{"name_orig": None, "name_dest": "lone"}, {"name_orig": "self", "name_dest": "self"}, {"name_orig": None, "name_dest": None},
             {"name_orig": "C1", "name_dest": None}, {"name_orig": "C1", "name_dest": "M1"}]
    rng.shuffle(rows)
    rows = [r | {"is_fraud": 1, "amount": Decimal(i)} for i, r in enumerate(rows)] + [{"name_orig": "C1", "name_dest": "chain000", "is_fraud": 0}]
    found = {r.account: (r.ring, r.accounts, r.payments, r.amount) for r in ops.fraud_rings(payments(spark, rows)).collect()}
    assert found == rings_by_union_find(rows)


def test_cleaning_twice_changes_only_deliveries(spark):
    hour = dt.timedelta(hours=1)
    rows = [{"type": " Cash_Out ", "name_orig": "A", "ingested_at": START + hour}, {"type": "CASH_OUT", "name_orig": "A"},
            {"type": "CASH_OUT", "name_orig": "A"}, {"type": "CASH_OUT", "name_orig": None}, {"type": None, "name_orig": "A"},
            {"type": "trans fer", "name_orig": "A"}, {"type": "caſh_out", "name_orig": "A"}, {"type": "\tDEBIT", "name_orig": "A"}]
    clean = ops.clean_transactions(payments(spark, rows))
    found = {r.txn_id: (r.type, r.deliveries) for r in clean.collect()}
    assert found == {1: ("CASH_OUT", 3), 3: ("CASH_OUT", 1), 4: (None, 1), 5: ("trans fer", 1), 6: ("caſh_out", 1), 7: ("\tDEBIT", 1)}
    again = ops.clean_transactions(clean.drop("deliveries"))
    assert {r.txn_id: (r.type, r.deliveries) for r in again.collect()} == {i: (t, 1) for i, (t, _) in found.items()}


def test_drift_is_none_for_like_scores_and_one_for_disjoint_ones(spark):
    blank = dict.fromkeys(PREDICTIONS.fieldNames()) | {"model_version": "m", "is_fraud": True}
    scores = {0: [1, 2, 3], 1: [1, 2, 3, 1, 2, 3], 3: [8, 9], 4: [2]}
    rows = [tuple((blank | {"fraud_probability": Decimal(s) / 10, "scored_at": START + dt.timedelta(days=d)}).values())
            for d, day in scores.items() for s in day]
    found = [r.drift for r in score_drift(spark.createDataFrame(rows, PREDICTIONS)).orderBy("day").collect()]
    assert found == [None, 0.0, 1.0, pytest.approx(5 / 11)]
