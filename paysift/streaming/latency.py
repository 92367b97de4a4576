"""Latency and throughput of the online scorer, batch by batch."""

from __future__ import annotations

import datetime as dt
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryListener

from paysift.functions.joins import join_small
from paysift.sources.tables import read_if_present

MEASURED = "batch_id long, started_at timestamp_ntz, requests long, latency_ms double"


class BatchTimes(StreamingQueryListener):
    """Notes start, rows and duration of every batch that received rows, for all queries of the session.

    Add it with ``spark.streams.addListener`` before the query starts. A batch's
    time runs until its outputs are stored; noting it as done comes after that.
    """

    def __init__(self):
        self.batches: dict[str, list[tuple]] = {}
        self._ended: dict[str, Event] = {}

    def onQueryStarted(self, event) -> None:
        self._ended.setdefault(str(event.runId), Event())

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if progress.numInputRows > 0:
            started = dt.datetime.fromisoformat(progress.timestamp).replace(tzinfo=None)
            took = progress.durationMs["triggerExecution"] - progress.durationMs.get("commitOffsets", 0)
            self.batches.setdefault(str(progress.runId), []).append(
                (progress.batchId, started, progress.numInputRows, float(took)))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self._ended.setdefault(str(event.runId), Event()).set()

    def of(self, query, timeout: float = 60) -> list[tuple]:
        """The batches of one run of a query; after its end, waits until all of them are reported."""
        run = str(query.runId)
        if not query.isActive and not self._ended.setdefault(run, Event()).wait(timeout):
            raise TimeoutError(f"the end of query run {run} was not reported")
        return list(self.batches.get(run, []))


def score_latency(spark: SparkSession, batches: list[tuple], out_root: str) -> DataFrame:
    """Each batch's latency, with what became of its requests by the scorer's outputs under ``out_root``.

    Requests that are neither scored nor rejected had come before, in the same batch or an earlier one.
    """
    measured = spark.createDataFrame(batches, MEASURED)
    for name, folder in (("scored", "responses"), ("rejected", "rejected")):
        rows = read_if_present(spark, f"{out_root}/{folder}", "request_id long, batch_id long")
        if rows is None:
            measured = measured.withColumn(name, F.lit(0).cast("long"))
        else:
            counts = rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias(name))
            measured = join_small(measured, counts, ["batch_id"], "left", null_safe=False).fillna(0, [name])
    return measured.select(
        "batch_id", "started_at", "requests", "scored", "rejected",
        (F.col("requests") - F.col("scored") - F.col("rejected")).alias("repeated"), "latency_ms",
        (F.col("requests") * 1000 / F.col("latency_ms")).alias("requests_per_second"))
