"""Per-account history kept current as transactions stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysift.operators.accounts import AccountStore
from paysift.operators.features import account_partials
from paysift.session import work_dir
from paysift.streaming.sources import run_until_caught_up, table_stream


def start_account_features(transactions: DataFrame, store: AccountStore, checkpoint: str, trigger: dict):
    """Aggregate per account with streaming state and upsert changed accounts after each batch.

    The state and the source offsets live in the checkpoint, so a restart
    resumes after the last committed batch and counts no row twice; a
    replayed batch writes the same totals again. No watermark: a late row
    is counted like any other.
    """
    totals = account_partials(transactions)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store.put(batch)

    return (totals.writeStream.outputMode("update").foreachBatch(upsert)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def stream_account_features(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the account stream until it has read every available transaction; return the account table."""
    root = root or work_dir(spark, "account-stream")
    store = AccountStore(spark, f"{root}/accounts")
    query = start_account_features(table_stream(spark, data_dir, "transactions"), store,
                                   f"{root}/checkpoint", {"availableNow": True})
    run_until_caught_up(query)
    return store.features()
