"""Incremental account features: merge newly accepted landing files into the stored accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.operators import ingest as ingest_ops
from paysift.operators.accounts import AccountStore
from paysift.operators.features import account_partials
from paysift.session import checkpoint_root, work_dir
from paysift.sources import landing
from paysift.sources.tables import read_table


def merge_new_files(store: AccountStore, lines: DataFrame, log: DataFrame) -> None:
    """Add the rows of accepted pending files to the stored accounts, once per file.

    Files that the store has already are skipped. The totals and the names of the
    merged files become visible together, so a job that stops can be rerun.
    """
    merged = store.merged_files().select(F.col("file_name").alias("source_file"), F.lit("success").alias("status"))
    pending = ingest_ops.pending_lines(lines, log.select("source_file", "status").unionByName(merged)).cache()
    report = landing.quality_report(pending).cache()
    accepted = report.where("passes").select("file_name")
    if not accepted.isEmpty():
        store.add(account_partials(ingest_ops.accepted_rows(pending, report)), accepted)
    pending.unpersist()
    report.unpersist()


def merge_account_features(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stored account features updated with the rows of newly accepted landing files."""
    checkpoint_root(spark)
    store = AccountStore(spark, f"{root or work_dir(spark, 'accounts')}/accounts")
    if not store.exists():
        store.initialize(read_table(spark, data_dir, "transactions"))
    merge_new_files(store, read_table(spark, data_dir, "landing_lines"), read_table(spark, data_dir, "ingestion_log"))
    return store.features()
