"""Continuous loading of landing files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.operators.ingest import LOADED_COLUMNS
from paysift.plans.ingest import LoadTarget, load_pending_files
from paysift.session import work_dir
from paysift.sources.tables import read_table
from paysift.streaming.sources import run_until_caught_up, table_stream


def start_file_loads(lines: DataFrame, prior_log: DataFrame, target: LoadTarget, checkpoint: str, trigger: dict,
                     base_transactions: DataFrame | None = None):
    """Each micro-batch runs the daily load over the files it brought.

    A file is written as its own partition before its audit row is
    appended; a replayed batch skips files already logged as loaded and
    overwrites any partition written without its audit row.
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        load_pending_files(batch.sparkSession, batch, prior_log, target, base_transactions,
                           run_id=f"stream__{batch_id}")

    return (lines.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


def stream_ingest_files(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load landing files as a stream until caught up; return the rows loaded."""
    target = LoadTarget(spark, root or work_dir(spark, "ingest-stream"))
    query = start_file_loads(table_stream(spark, data_dir, "landing_lines"),
                             read_table(spark, data_dir, "ingestion_log"), target,
                             f"{target.table}_checkpoint", {"availableNow": True},
                             read_table(spark, data_dir, "transactions"))
    run_until_caught_up(query)
    loaded = target.audit().where(F.col("status") == "success").select("source_file")
    return target.loaded().join(loaded, "source_file", "left_semi").select(*LOADED_COLUMNS)
