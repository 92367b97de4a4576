"""Online scoring: requests streamed from a folder, scored once each, across a restart."""

import datetime as dt
import glob
import json
from decimal import Decimal as D

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from paysift import schemas
from paysift.operators import scoring
from paysift.operators import training as train_ops
from paysift.session import work_dir
from paysift.streaming.latency import BatchTimes, score_latency
from paysift.streaming.scoring import ChampionCache, start_request_scoring
from paysift.streaming.sources import run_until_caught_up


def _feature_rows(spark):
    """Made-up feature rows: drains of the origin are fraud, everything else is not."""
    rows = []
    for i in range(1, 121):
        fraud = int(i % 4 == 0)
        amount = float(100 + 7 * i)
        old = amount if fraud else amount * 3
        new = 0.0 if fraud else old - amount
        rows.append((i, "TRANSFER" if i % 2 else "CASH_OUT", amount, old - new, float(new == 0.0),
                     float(13 * i % 500), fraud))
    return spark.createDataFrame(rows, "txn_id long, type string, amount double, balance_diff_orig double, "
                                       "orig_zero_end double, new_balance_dest double, is_fraud int")


def _registered_model(spark, root):
    rows = _feature_rows(spark)
    cand = train_ops.Candidate("logreg", params={"max_iter": 50})
    trained = train_ops.train_candidate(cand, rows.where("txn_id % 5 <> 0"), rows.where("txn_id % 5 = 0"),
                                        cv_folds=0)
    path = f"{root}/models/logreg_manual__t"
    train_ops.save_bundle(spark, trained, path)
    run = ("manual__t", "logreg", "logreg_manual__t", 96, D("0.2500"), D("0.9000"), D("0.9000"), D("0.9000"),
           D("0.9000"), None, None, None, None, None, None, path, dt.datetime(2026, 12, 1))
    return spark.createDataFrame([run], schemas.MODEL_RUNS)


def _requests(spark, folder):
    t0 = dt.datetime(2026, 12, 1, 8, 0)
    ok = {"type": "TRANSFER", "amount": 250.0, "old_balance_orig": 250.0, "new_balance_orig": 0.0,
          "old_balance_dest": 0.0, "new_balance_dest": 0.0}
    rows = [
        (1, t0, json.dumps(ok)),
        (2, t0 + dt.timedelta(minutes=1), json.dumps(dict(ok, type="CASH_OUT", amount="12.50",
                                                          account_tx_count="7"))),
        (1, t0, json.dumps(ok)),  # the same message delivered twice
        (3, t0 + dt.timedelta(minutes=2), json.dumps(dict(ok, type="PAYMENT"))),
        (4, t0 + dt.timedelta(minutes=3), '{"type": "TRANSFER", "amount": 1'),  # cut off mid-body
    ]
    spark.createDataFrame(rows, schemas.SCORING_REQUESTS).write.parquet(folder)


def _stop_once(monkeypatch, owner, name):
    """Let the next call of a function fail, as if the job had been stopped there."""
    real = getattr(owner, name)

    def stop(*args, **kwargs):
        monkeypatch.setattr(owner, name, real)
        raise RuntimeError("stopped here")

    monkeypatch.setattr(owner, name, stop)


def test_online_scoring_scores_each_request_once(spark, monkeypatch):
    root = work_dir(spark, "online-test")
    runs = _registered_model(spark, root)
    _requests(spark, f"{root}/requests")
    out, predictions = f"{root}/online", scoring.predictions_table(spark, f"{root}/predictions")

    def run_once():
        cache = ChampionCache(spark, lambda: (runs, None))
        stream = spark.readStream.schema(schemas.SCORING_REQUESTS).parquet(f"{root}/requests")
        run_until_caught_up(start_request_scoring(stream, cache, predictions, out, f"{out}/_checkpoint",
                                                  {"availableNow": True}))

    # Stopped after the responses are written, but before the predictions are.
    _stop_once(monkeypatch, type(predictions), "write")
    with pytest.raises(StreamingQueryException):
        run_once()
    assert predictions.read().isEmpty()
    # Stopped after the predictions are written, but before the stream notes the batch as done.
    _stop_once(monkeypatch, type(predictions), "compact")
    with pytest.raises(StreamingQueryException):
        run_once()
    for _ in range(2):
        run_once()
        scored = spark.read.parquet(f"{out}/responses").collect()
        assert sorted(r.request_id for r in scored) == [1, 2]
        for r in scored:
            assert 0.0 <= r.fraud_probability <= 1.0
            assert r.is_fraud == (r.fraud_probability >= r.threshold_used)
            assert r.model_version == "logreg_manual__t"
        assert {r.request_id: r.amount for r in scored} == {1: 250.0, 2: 12.5}
        reasons = {r.request_id: r.reason for r in spark.read.parquet(f"{out}/rejected").collect()}
        assert sorted(reasons) == [3, 4] and "PAYMENT" in reasons[3]
        stored = predictions.read("api").collect()
        assert sorted((r.request_id, r.source, r.amount) for r in stored) == [(1, "api", D("250.00")), (2, "api", D("12.50"))]


def test_batch_scores_replace_batch_scores_only(spark):
    root = work_dir(spark, "batch-test")
    runs, predictions = _registered_model(spark, root), scoring.predictions_table(spark, f"{root}/predictions")
    online = spark.createDataFrame([(7, "api", 0.5)], "request_id long, source string, fraud_probability double")
    predictions.write(scoring.as_predictions(online, predictions), "api")
    blank = dict.fromkeys(schemas.TRANSACTIONS.fieldNames()) | {
        "amount": D(90), "old_balance_orig": D(90), "new_balance_orig": D(0), "new_balance_dest": D(5)}
    rows = [{"type": "TRANSFER"}, {"type": "TRANSFER"}, {"type": "CASH_OUT", "new_balance_dest": None}, {"type": "PAYMENT"}]
    tx = spark.createDataFrame([tuple((blank | {"txn_id": i} | r).values()) for i, r in enumerate(rows)], schemas.TRANSACTIONS)

    scored = scoring.batch_score(spark, tx, runs, predictions, f"{root}/rejects").collect()
    assert [r.txn_id for r in sorted(scored)] == [0, 1] and len({r.fraud_probability for r in scored}) == 1
    assert {r.is_fraud for r in scored} == {True} and {r.source for r in scored} == {"batch"}
    assert [r.txn_id for r in spark.read.parquet(f"{root}/rejects").collect()] == [2]
    # With nothing left to score, no old score stays.
    assert scoring.batch_score(spark, tx.where("type = 'PAYMENT'"), runs, predictions, f"{root}/rejects").isEmpty()
    assert [r.request_id for r in predictions.read().collect()] == [7]
    with pytest.raises(RuntimeError):
        scoring.batch_score(spark, tx, runs.limit(0), predictions, f"{root}/rejects")


def test_importances_do_not_depend_on_units(spark):
    root = work_dir(spark, "importance-test")
    _, model, meta = scoring.load_champion(spark, _registered_model(spark, root))
    blank = dict.fromkeys(schemas.TRANSACTIONS.fieldNames()) | {"type": "TRANSFER", "old_balance_orig": D(0), "new_balance_orig": D(0)}
    rows = [tuple((blank | {"txn_id": i, "amount": D(100 * i), "new_balance_dest": D(7)}).values()) for i in range(5)]
    found = scoring.feature_importances(model, meta.features, spark.createDataFrame(rows, schemas.TRANSACTIONS))
    # Only the amount varies here, so only the amount can matter.
    assert {r.feature: r.importance for r in found.collect()} == {f: float(f == "amount") for f in schemas.SERVING_FEATURES}


def test_latency_rows_account_for_every_request(spark):
    root = work_dir(spark, "latency-test")
    runs = _registered_model(spark, root)
    _requests(spark, f"{root}/requests/1")
    _requests(spark, f"{root}/requests/2")  # everything delivered once more
    more = spark.read.parquet(f"{root}/requests/1").where("request_id = 2").withColumn("request_id", F.lit(9).cast("long"))
    more.write.parquet(f"{root}/requests/3")
    out, times = f"{root}/online", BatchTimes()
    stream = (spark.readStream.schema(schemas.SCORING_REQUESTS).option("maxFilesPerTrigger", 1).parquet(f"{root}/requests/*"))
    spark.streams.addListener(times)
    query = start_request_scoring(stream, ChampionCache(spark, lambda: (runs, None)),
                                  scoring.predictions_table(spark, f"{root}/predictions"), out, f"{out}/_checkpoint",
                                  {"availableNow": True})
    run_until_caught_up(query)
    found = score_latency(spark, times.of(query), out).collect()
    spark.streams.removeListener(times)
    files = [len(pd.read_parquet(f)) for f in glob.glob(f"{root.removeprefix('file:')}/requests/*/*.parquet")]
    assert sorted(r.requests for r in found) == sorted(n for n in files if n)
    assert [sum(r[c] for r in found) for c in ("requests", "scored", "rejected", "repeated")] == [11, 3, 2, 6]
    for r in found:
        assert r.latency_ms > 0 and r.repeated >= 0 and r.requests_per_second == pytest.approx(1000 * r.requests / r.latency_ms)
