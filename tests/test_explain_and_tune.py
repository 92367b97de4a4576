"""Reasons for scores against all orders of switching features, and the search for settings, on small made-up rows."""

import math
from itertools import permutations
from statistics import median_low

import pytest

from paysift.operators import training
from paysift.operators.explain import explain_scores, set_weights
from paysift.operators.tuning import tune_boosted
from paysift.schemas import SERVING_FEATURES


def _transactions(spark):
    """Made-up payments: drained accounts are fraud; some rows lack a balance or are of another type."""
    return spark.range(60).selectExpr(
        "id AS txn_id", "CASE WHEN id % 10 = 9 THEN 'PAYMENT' WHEN id % 3 = 0 THEN 'TRANSFER' ELSE 'CASH_OUT' END AS type",
        "CAST(id * 7 % 50 + 1 AS decimal(18,2)) AS amount", "CAST(id * 7 % 50 + 1 AS decimal(18,2)) AS old_balance_orig",
        "CAST(IF(id % 4 = 0, 0, id % 13) AS decimal(18,2)) AS new_balance_orig",
        "CAST(IF(id = 7, NULL, id % 5) AS decimal(18,2)) AS new_balance_dest",
        "CAST(NULL AS decimal(18,2)) AS old_balance_dest", "CAST(id % 4 = 0 AS int) AS is_fraud")


def _rows(spark):
    derived = _transactions(spark).selectExpr("*", "old_balance_orig - new_balance_orig AS balance_diff_orig",
                                              "CAST(new_balance_orig = 0 AS int) AS orig_zero_end")
    return training.model_rows(derived, SERVING_FEATURES)


def test_contributions_are_averages_over_all_orders(spark):
    rows = _rows(spark)
    model = training.train_candidate(training.Candidate("logreg", params={"max_iter": 20}), rows, rows, cv_folds=0).model
    weights, constant = model.stages[-1].coefficients.toArray(), model.stages[-1].intercept

    def p(values):
        return 1 / (1 + math.exp(-constant - sum(w * v for w, v in zip(weights, values, strict=True))))

    own = {r.txn_id: (r.balance_diff_orig, r.orig_zero_end, r.new_balance_dest, r.amount, float(r.type == "TRANSFER"))
           for r in rows.collect()}
    typical = [median_low(column) for column in zip(*own.values(), strict=True)]
    found = {r.txn_id: r for r in explain_scores(_transactions(spark), model, list(SERVING_FEATURES)).collect()}
    assert found.keys() == own.keys() and 7 not in found and 9 not in found
    orders = list(permutations(range(5)))
    for txn, values in own.items():
        shares = [0.0] * 5
        for order in orders:
            mixed = list(typical)
            for i in order:
                before, mixed[i] = p(mixed), values[i]
                shares[i] += (p(mixed) - before) / len(orders)
        assert found[txn].fraud_probability == pytest.approx(p(values), abs=1e-9)
        assert found[txn].baseline_probability == pytest.approx(p(typical), abs=1e-9)
        for i, feature in enumerate(SERVING_FEATURES):
            assert found[txn][f"by_{feature}"] == pytest.approx(shares[i], abs=1e-9)
            assert values[i] != typical[i] or found[txn][f"by_{feature}"] == 0
    assert explain_scores(_transactions(spark).limit(0), model, list(SERVING_FEATURES)).isEmpty()


def test_weights_cover_only_the_features_that_differ():
    for differing in range(1, 6):
        for last, sign in ((True, 1), (False, -1)):
            by_size = set_weights(5, last)[differing * 6:differing * 6 + 6]
            sets = [math.comb(differing - 1, size - 1 if last else size) if size >= last else 0 for size in range(6)]
            assert sum(w * n for w, n in zip(by_size, sets, strict=True)) == pytest.approx(sign)
            assert not any(by_size[differing + 1:])


def test_settings_are_chosen_without_the_test_rows(spark):
    rows = _rows(spark)
    train, test = rows.where("txn_id < 45"), rows.where("txn_id >= 45")
    results, winner = tune_boosted(train, test, depths=(2, 1), rates=(0.2, 0.1), rounds=2)
    found = {(r.max_depth, r.learning_rate): r for r in results.collect()}
    assert len(found) == 4 and {(r.train_rows, r.test_rows) for r in found.values()} == {(train.count(), test.count())}
    best = min(found, key=lambda s: (-found[s].validation_auc, *s))
    assert [s for s, r in found.items() if r.chosen] == [best] == [s for s, r in found.items() if r.test_auc is not None]
    stored = winner.model.stages[-1]
    assert (stored.getMaxDepth(), stored.getStepSize()) == best
    # Where one class is missing, no setting can be judged.
    results, winner = tune_boosted(train.where("is_fraud = 0"), test, depths=(1,), rates=(0.1,), rounds=2)
    assert winner is None and [(r.validation_auc, r.chosen, r.test_auc) for r in results.collect()] == [(None, False, None)]
