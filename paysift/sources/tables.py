"""Reading and writing the stored tables.

Tables are Parquet folders or files named ``<name>.parquet`` under a data
directory. Reads go through ``spark.read.parquet`` so filters and column
selections reach the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from paysift import schemas

TABLE_SCHEMAS = {
    "transactions": schemas.TRANSACTIONS,
    "landing_lines": schemas.LANDING_LINES,
    "scoring_requests": schemas.SCORING_REQUESTS,
    "ingestion_log": schemas.INGESTION_LOG,
    "model_runs": schemas.MODEL_RUNS,
    "predictions": schemas.PREDICTIONS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one stored table of the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], TABLE_SCHEMAS[name])


def read_if_present(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is there; any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def ensure_table(spark: SparkSession, path: str, name: str) -> None:
    """Create an empty Parquet table with the fixed schema if none exists at ``path``."""
    if read_if_present(spark, path, TABLE_SCHEMAS[name]) is None:
        empty_table(spark, name).write.mode("append").parquet(path)


def read_or_empty(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The stored table at ``path``, created empty if it is not there yet."""
    ensure_table(spark, path, name)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def register_views(views: dict[str, DataFrame]) -> None:
    """Make DataFrames queryable by name in SQL for the session."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
