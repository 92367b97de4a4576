import datetime as dt
from decimal import Decimal as D

import pytest

from paysift.operators import registry as ops
from paysift.plans import registry as plans
from paysift import schemas

from oracle import assert_matches

CASES = [
    (plans.select_champion, plans.SELECT_CHAMPION_SQL),
    (plans.promote_champion, plans.PROMOTE_CHAMPION_SQL),
    (plans.current_champion, plans.CURRENT_CHAMPION_SQL),
    (plans.model_version_names, plans.MODEL_VERSION_NAMES_SQL),
    (plans.prediction_responses, plans.PREDICTION_RESPONSES_SQL),
    (plans.latest_prediction_per_transaction, plans.LATEST_PREDICTION_PER_TRANSACTION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_registry_matches_sql(spark, sf001, query, sql):
    assert_matches(query(spark, sf001), sql, sf001)


@pytest.mark.parametrize("query,sql", CASES[:3], ids=["select_odd", "promote_odd", "current_odd"])
def test_registry_on_odd_rows(spark, odd, query, sql):
    assert_matches(query(spark, odd), sql, odd)


def _run(run, algo, auc, minute):
    t = dt.datetime(2026, 12, 1, 0, minute)
    return (run, algo, f"{algo}_{run}", 10, D("0.1000"), None if auc is None else D(auc), None, None, None,
            None, None, None, None, None, None, f"/m/{algo}_{run}.pkl", t)


def test_tie_order_and_single_champion(spark):
    rows = [_run("r1", "logreg", "0.9500", 1), _run("r1", "random_forest", "0.9990", 2),
            _run("r1", "xgboost", "0.9990", 3),
            _run("r2", "logreg", "0.9000", 10), _run("r2", "xgboost", None, 11),
            _run("r2", "logreg", "0.8000", 12)]  # a retry logs the run again later
    runs = spark.createDataFrame(rows, schemas.MODEL_RUNS)
    winners = {r.run_id: (r.algorithm, r.roc_auc) for r in ops.select_champion(runs).collect()}
    assert winners == {"r1": ("random_forest", D("0.9990")), "r2": ("logreg", D("0.8000"))}
    flagged = ops.promote_champion(runs).where("is_champion").collect()
    assert len(flagged) == 1 and flagged[0].run_id == "r2" and flagged[0].roc_auc == D("0.8000")


def test_no_winner_means_no_champion(spark):
    runs = spark.createDataFrame([_run("r1", "xgboost", None, 1)], schemas.MODEL_RUNS)
    assert ops.current_champion(runs).count() == 0
    assert ops.promote_champion(runs).where("is_champion").count() == 0
