"""Parquet tables whose writes show all at once or not at all.

The rows of each write go to a folder of their own, a part, and count only once
the table's commit list names it. Adding to the list is one small file, so a job
that stops at any point leaves either all of its rows or none, and one that is
rerun under the same key adds nothing twice. Readers never see a half-written part.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.sources.tables import read_if_present

COMMITS = "number long, part string, slot string, replaces boolean, key string, committed_at timestamp_ntz"


class CommittedTable:
    """A table at ``root``; its rows belong to slots, each of which can be replaced as a whole.

    Writers to different slots may work at the same time, those to one slot may not.
    Replaced and abandoned parts stay on disk, so running readers are not disturbed.
    """

    def __init__(self, spark: SparkSession, root: str, schema):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def _commits(self) -> DataFrame:
        commits = read_if_present(self.spark, f"{self.root}/commits", COMMITS)
        return self.spark.createDataFrame([], COMMITS) if commits is None else commits

    def live_parts(self, slot: str | None = None) -> list[tuple[str, int, str]]:
        """Slot, number and folder of every part that readers see, oldest first."""
        commits = self._commits() if slot is None else self._commits().where(F.col("slot") == slot)
        rows = commits.select("slot", "number", "part", "replaces").distinct().collect()
        first = {r.slot: 0 for r in rows}
        for r in rows:
            first[r.slot] = max(first[r.slot], r.number if r.replaces else 0)
        return sorted((r.slot, r.number, r.part) for r in rows if r.number >= first[r.slot])

    def keys(self) -> DataFrame:
        """The keys of all writes so far."""
        return self._commits().where("key is not null").select("key").distinct()

    def has(self, key: str) -> bool:
        """Whether something was written under the key."""
        return not self._commits().where(F.col("key") == key).isEmpty()

    def read(self, slot: str | None = None) -> DataFrame:
        """All rows, or those of one slot."""
        parts = [f"{self.root}/parts/{part}" for _, _, part in self.live_parts(slot)]
        return self.spark.read.schema(self.schema).parquet(*parts) if parts else self.spark.createDataFrame([], self.schema)

    def write(self, rows: DataFrame, slot: str = "all", replace: bool = False, keys: DataFrame | None = None,
              key: str | None = None) -> bool:
        """Add rows to a slot, or put them in place of its rows; returns whether anything was written.

        A write under a ``key`` that the table already has does nothing. ``keys`` (one
        column, ``key``) records several at once; the caller has left out what they cover.
        """
        if key is not None and self.has(key):
            return False
        number = max((n for _, n, _ in self.live_parts(slot)), default=0) + 1
        part = f"{slot}-{number:09d}-{uuid.uuid4().hex[:8]}"
        rows.write.parquet(f"{self.root}/parts/{part}")
        if keys is None:
            keys = self.spark.range(1).select(F.lit(key).cast("string").alias("key"))
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        commit = keys.select(F.lit(number).cast("long").alias("number"), F.lit(part).alias("part"), F.lit(slot).alias("slot"),
                             F.lit(replace).alias("replaces"), "key", F.lit(now).cast("timestamp_ntz").alias("committed_at"))
        commit.coalesce(1).write.mode("append").parquet(f"{self.root}/commits")  # one file: there or not there
        return True

    def compact(self, slot: str, most: int = 100) -> None:
        """Write the slot's rows as one part if they are spread over more than ``most``."""
        if len(self.live_parts(slot)) > most:
            self.write(self.read(slot), slot, replace=True)
