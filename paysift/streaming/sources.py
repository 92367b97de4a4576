"""Stored tables read as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysift.sources.tables import TABLE_SCHEMAS


def table_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream over the files of a stored table; files that land in its folder later are picked up."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A pattern may name a folder or a single file; a plain path has to be a folder.
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}[.]parquet")


def run_until_caught_up(query) -> None:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
