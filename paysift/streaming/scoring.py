"""Online scoring of JSON requests with the current champion."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.operators import registry
from paysift.operators.scoring import ONLINE, apply_model, as_predictions, choose_threshold, model_inputs
from paysift.operators.training import load_bundle
from paysift.schemas import SERVING_FEATURES
from paysift.sources.committed import CommittedTable
from paysift.sources.requests import parse_requests

REQUEST_KEEP = ["request_id", "txn_id", "type", "amount", "old_balance_orig", "new_balance_orig",
                "old_balance_dest", "new_balance_dest"]


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class ChampionCache:
    """The model in use, switched to a newly promoted champion without a restart.

    ``refresh`` looks the champion up in the registry; when its version
    differs from the loaded one it loads the new bundle, and if that load
    fails the old model stays in use. Every check is recorded in ``events``.
    """

    def __init__(self, spark: SparkSession, registry_tables: Callable[[], tuple[DataFrame, DataFrame | None]]):
        self.spark = spark
        self.registry_tables = registry_tables
        self.version = None
        self.model = None
        self.meta = None
        self.events: list[dict] = []

    def refresh(self) -> str | None:
        runs, promotions = self.registry_tables()
        champ = registry.current_champion(runs, promotions).first()
        event = {"checked_at": _now(), "before": self.version, "champion": None if champ is None else
                 champ.model_version, "loaded": False, "error": None}
        if champ is not None and champ.model_version != self.version:
            try:
                model, meta = load_bundle(self.spark, champ.model_path)
            except Exception as exc:
                event["error"] = str(exc).splitlines()[0][:200]
            else:
                self.version, self.model, self.meta = champ.model_version, model, meta
                event["loaded"] = True
        event["after"] = self.version
        self.events.append(event)
        return self.version

    def events_frame(self) -> DataFrame:
        rows = [(e["checked_at"], e["before"], e["champion"], e["loaded"], e["error"], e["after"]) for e in self.events]
        return self.spark.createDataFrame(rows, "checked_at timestamp_ntz, version_before string, champion string, "
                                                "loaded boolean, error string, version_after string")


def score_request_batch(batch: DataFrame, cache: ChampionCache, threshold: float | None, scored_at) -> tuple:
    """Validate a batch of requests and score the valid ones; returns (scored, rejected)."""
    cache.refresh()
    if cache.model is None:
        raise RuntimeError("no champion model: requests cannot be scored")
    validated = parse_requests(batch).cache()
    rejected = validated.where(~F.col("valid")).select("request_id", "received_at", "reason")
    features = list(cache.meta.features) if cache.meta.features else list(SERVING_FEATURES)
    inputs = model_inputs(validated.where("valid"), features)
    scored = apply_model(cache.model, inputs.where("_complete"), features, REQUEST_KEEP,
                         choose_threshold(threshold, cache.meta.threshold), cache.version, scored_at, ONLINE)
    scored = scored.withColumn("fraud_probability", F.col("fraud_probability").cast("double"))
    return scored, rejected


def start_request_scoring(requests: DataFrame, cache: ChampionCache, predictions: CommittedTable, out_root: str,
                          checkpoint: str, trigger: dict, threshold: float | None = None):
    """Score arriving requests exactly once.

    Redelivered copies are identical, so deduplication by request id keeps one.
    All ids are remembered, so a request counts however late it comes; the
    session's state store keeps them on disk.

    Each batch writes its responses and its rejected requests to folders of its own
    under ``out_root``, then adds the scores to the predictions. That last step marks
    the batch as done: a replay before it starts the batch over, one after it writes nothing.
    """
    unique = requests.dropDuplicates(["request_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        key = f"{checkpoint}#{batch_id}"
        if predictions.has(key):
            batch.write.format("noop").mode("overwrite").save()  # the stream has to note the ids of the batch again
            return
        scored, rejected = score_request_batch(batch, cache, threshold, _now())
        responses = f"{out_root}/responses/batch_id={batch_id}"
        scored.write.mode("overwrite").parquet(responses)
        rejected.write.mode("overwrite").parquet(f"{out_root}/rejected/batch_id={batch_id}")
        stored = batch.sparkSession.read.schema(scored.schema).parquet(responses)
        predictions.write(as_predictions(stored, predictions), ONLINE, key=key)
        predictions.compact(ONLINE)

    return (unique.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())
