"""Stored per-account features that are updated by account.

Accounts are kept as parts that add up (row count, amount sum and count, maximum,
type counts, zero-balance starts). An update writes new rows for the accounts that
changed and nothing else; of an account's rows the latest version counts. From
time to time all accounts are written once more, so that reading stays cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions.joins import join_small
from paysift.operators.features import account_partials, finish_accounts
from paysift.sources.committed import CommittedTable

PARTIALS = {
    "name_orig": "string", "tx_count": "bigint", "amount_sum": "decimal(38,2)", "amount_count": "bigint",
    "max_amount": "decimal(18,2)", "transfer_count": "bigint", "cashout_count": "bigint", "zero_balance_starts": "bigint",
}

# Updates after which all accounts are written anew.
UPDATES_PER_REWRITE = 30


def combine_partials(parts: DataFrame) -> DataFrame:
    """Add up the partials of each account; maxima take the larger."""
    sums = [F.max(c) if c == "max_amount" else F.sum(c) for c in PARTIALS if c != "name_orig"]
    return _typed(parts.groupBy("name_orig").agg(*[s.alias(c) for s, c in zip(sums, list(PARTIALS)[1:], strict=True)]))


def _typed(parts: DataFrame) -> DataFrame:
    return parts.select(*[F.col(c).cast(t).alias(c) for c, t in PARTIALS.items()])


class AccountStore:
    """Per-account partials at ``path``; one job may update them at a time."""

    def __init__(self, spark: SparkSession, path: str, updates_per_rewrite: int = UPDATES_PER_REWRITE):
        schema = ", ".join(f"{c} {t}" for c, t in PARTIALS.items()) + ", version bigint"
        self.table = CommittedTable(spark, path, schema)
        self.updates_per_rewrite = updates_per_rewrite

    def exists(self) -> bool:
        return bool(self.table.live_parts())

    def partials(self) -> DataFrame:
        """The latest version of each account."""
        columns = list(PARTIALS)[1:]
        latest = F.max_by(F.struct(*columns), "version").alias("latest")
        return self.table.read().groupBy("name_orig").agg(latest).select("name_orig", "latest.*")

    def features(self) -> DataFrame:
        """The published account features."""
        return finish_accounts(self.partials())

    def merged_files(self) -> DataFrame:
        """``file_name`` of every file whose rows are in the store."""
        return self.table.keys().withColumnRenamed("key", "file_name")

    def initialize(self, transactions: DataFrame) -> None:
        """Build the store from all transactions (one aggregation)."""
        self._write(_typed(account_partials(transactions)), replace=True)

    def add(self, new_partials: DataFrame, files: DataFrame | None = None) -> None:
        """Add the partials of new rows to their accounts.

        ``files`` (one column, ``file_name``) are recorded as merged by the same
        commit that makes the new totals visible.
        """
        new = _typed(new_partials).checkpoint()
        stored = join_small(self.partials(), new.select("name_orig"), ["name_orig"], "left_semi")
        self._write(combine_partials(stored.unionByName(new)), files)

    def put(self, totals: DataFrame) -> None:
        """Replace the stored partials of the given accounts."""
        self._write(_typed(totals))

    def _write(self, rows: DataFrame, files: DataFrame | None = None, replace: bool = False) -> None:
        parts = self.table.live_parts()
        version = max((number for _, number, _ in parts), default=0) + 1
        self.table.write(rows.withColumn("version", F.lit(version).cast("long")), replace=replace,
                         keys=None if files is None else files.select(F.col("file_name").alias("key")))
        if not replace and len(parts) >= self.updates_per_rewrite:
            self._write(self.partials(), replace=True)
